"""Weighted source mixing, using fixed-size blocks apportioned by the Sainte-Laguë method.

Each source's documents are concatenated in a seeded order and repeated for each epoch. This stream
is split into blocks with equal word counts. Each block of the mix is allocated to the source with
the highest quotient, so every shard gets a whole number of blocks from each source. Shards then
fill their quotas from the streams, so the seed determines the sample, and no document is repeated
until its source is exhausted.

Only the seeded sort keys (``draw``) and sizes are sorted. This yields each source's cutoff
(``cut``), the key at which its last epoch ends. Comparing a document's key with the cutoff
determines how many times it is sampled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_count, shiftright, xxhash64

from hopscope.llm.apportionment import allocate_capped_shares, sainte_lague
from hopscope.llm.columns import WORD, pack_row, unpack_row, row_key, text
from hopscope.operators.ordering import with_row_number
from hopscope.operators.skew import (
    join_summary,
    fits_one_task,
    join_lookup,
    with_join_hint,
)
from hopscope.session import materialize, materialize_as_parquet

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

_MAX_BLOCK_WORDS = 2048
_BLOCKS_IN_SMALLEST_TARGET = 256

# Each source contributes `epochs` full passes over its stream plus `rest` more words. Shard n gets
# the word offsets in the half-open range [edges[n], edges[n + 1]).
_SOURCE_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "epochs": pa.int64(),
        "rest": pa.int64(),
        "edges": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class MixPlan:
    """Block ``quotas`` per shard and source, and each document's offset in its source's stream."""

    quotas: DataFrame
    block_words: int
    _sized: DataFrame
    _draws: DataFrame
    _sources: DataFrame

    def shares(self) -> DataFrame:
        """Return documents with ``size``, ``source_size``, the source's ``target`` and ``taken``.

        All four are word counts, and ``taken`` includes repeats.
        """
        return unpack_row(self._taken(), ["size", "source_size", "target", "taken"])

    def documents(self) -> DataFrame:
        """Return each document in full, once for every time it is sampled.

        The document in which a source's last block ends is included if at least half is sampled.
        """
        return unpack_row(self._copies())

    def in_shards(self) -> DataFrame:
        """Return :meth:`documents` in training order: by ``shard``, then in seeded order.

        Each document is assigned in full to the shard whose quota covers its last word, so every
        shard preserves the source proportions, and a document's repeats are one source epoch apart.
        """
        return unpack_row(self._sharded(), ["shard"])

    def in_training_order(self) -> DataFrame:
        """Return :meth:`in_shards` with only the original document columns."""
        return unpack_row(self._sharded())

    def shares_by_shard(self) -> DataFrame:
        """Return :meth:`shares` without the text, adding the per-shard spans as ``shards``."""
        without_text = self._sized.withColumn("row", col("row").dropFields("text"))
        with_spans = self._dealt(materialize_as_parquet(without_text)).selectExpr(
            "*", "aggregate(shards, 0L, (total, span) -> total + span.words) as taken"
        )
        return unpack_row(
            with_spans, ["size", "source_size", "target", "taken", "shards"]
        )

    def spans(self) -> DataFrame:
        """Return a document row per sampled span, with ``shard``, ``first_word`` and ``words``."""
        spans = self._dealt(self._sized).selectExpr("row", "inline(shards)")
        return unpack_row(spans, ["shard", "first_word", "words"])

    def _dealt(self, sized_docs: DataFrame) -> DataFrame:
        """Add ``shards``, the spans where a document overlaps each shard's range of the stream."""
        offsets = self._draws.select("source", "draw", "start")
        with_offsets = _offset_duplicate_rows(
            join_summary(sized_docs, offsets, ["source", "draw"], "left")
        )
        spans = """transform(sequence(0, size(edges) - 2), n -> struct(
            n as shard, greatest(edges[n] - low, 0) as first_word,
            least(low + size, edges[n + 1]) - greatest(low, edges[n]) as words))"""
        starts = "if(size = 0, array(), sequence(start, start + epochs * source_size, source_size))"
        shards = f"flatten(transform({starts}, low -> filter({spans}, span -> span.words > 0)))"
        return self._with_source(with_offsets).withColumn("shards", expr(shards))

    def _copies(self) -> DataFrame:
        n_copies = "int((2 * taken + size) div greatest(2 * size, 1))"
        epochs = f"posexplode(array_repeat(0, {n_copies})) as (epoch, unused)"
        return self._taken().selectExpr("row", "source", "draw", epochs)

    def _sharded(self) -> DataFrame:
        """Assign each copy to a shard using the small set of shard boundary keys, then sort."""
        in_range = "edge -> edge % source_size between start and start + size - 1"
        boundaries = (
            self._with_source(self._draws)
            .selectExpr(
                "*",
                f"explode(filter(slice(edges, 2, size(edges) - 2), {in_range})) edge",
            )
            .groupBy("source")
            .agg(
                expr(
                    "collect_list(struct(int(edge div source_size) epoch, draw)) as borders"
                )
            )
        )
        shard = expr(
            "nvl(array_size(filter(borders, at -> at <= struct(epoch, draw))), 0) shard"
        )
        sharded = join_summary(self._copies(), boundaries, ["source"], "left")
        sharded = sharded.select("row", shard, xxhash64("draw", "epoch").alias("place"))
        return sharded.repartitionByRange("shard", "place").sortWithinPartitions(
            "shard", "place"
        )

    def _taken(self) -> DataFrame:
        """Add ``taken``, the sampled word count. Only duplicate texts at a cutoff are sorted."""
        cutoffs = materialize(
            self._with_source(self._draws)
            .filter("start <= rest and rest < start + size")
            .selectExpr("source", "draw as cut", "start", "copies")
        )
        sources = join_summary(self._sources.drop("edges"), cutoffs, ["source"], "left")
        df = join_summary(self._sized, sources, ["source"])
        if (max_copies := cutoffs.agg(F.max("copies")).first()[0] or 0) > 1:
            at_cutoff = expr("draw <=> cut")
            tied = _offset_duplicate_rows(
                df.filter(at_cutoff), hot=not fits_one_task(df, max_copies)
            )
            df = df.filter(~at_cutoff).unionByName(tied)
        remainder = "if(draw = cut, greatest(least(rest - start, size), 0), if(draw < cut, size, 0))"
        return df.selectExpr("*", f"epochs * size + {remainder} as taken")

    def _with_source(self, df: DataFrame) -> DataFrame:
        sources = with_join_hint(self._sources, self.quotas.count())
        return join_lookup(df, sources, ["source"], "inner")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    shards: int = 16,
    block_words: int | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a weighted mix of sources totalling ``share`` times the word count of ``docs``.

    ``weights`` maps each ``source`` to include to its weight, or is a function that receives all
    sources in code-point order with null last. Each source is capped at ``max_epochs`` times its
    size, and any shortfall is redistributed to the others. Each source meets its target to within
    about one block. By default, blocks are small enough for 256 to fit in the smallest target, and
    have at most 2048 words.

    Null is treated as a separate source. Null or wordless texts are never sampled. Duplicate rows
    and rows with a null id each count separately. Long texts span multiple blocks. Tied quotients
    go to the earlier source. Empty input gives an empty mix, and added columns overwrite input
    columns of the same name. Planning collects one number per source to the driver, no documents.
    """
    if share < 0 or min(max_epochs, shards, block_words or 1) < 1:
        raise ValueError(
            "share can't be negative, and epochs, shards and blocks must be positive"
        )
    spark = docs.sparkSession
    sized_docs = pack_row(
        docs,
        col("source").cast("string"),
        regexp_count(text(), lit(WORD)).cast("bigint").alias("size"),
        xxhash64(lit(seed), *row_key()).alias("draw"),
    )
    draws = materialize_as_parquet(
        sized_docs.groupBy("source", "draw").agg(
            expr("sum(size) as size"), expr("count(*) as copies")
        )
    )

    size_by_source = dict(draws.groupBy("source").sum("size").collect())
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    sizes = [size_by_source[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if any(weight < 0 for weight in source_weights):
        raise ValueError("a weight can't be negative")
    targets = allocate_capped_shares(
        share * sum(sizes), source_weights, [max_epochs * size for size in sizes]
    )
    block_size = block_words or _choose_block_words(targets)
    caps = [max_epochs * size // block_size for size in sizes]

    # Allocations never shrink as the total grows, so quotas are differences of cumulative counts.
    n_blocks = min(round(sum(targets) / block_size), sum(caps))
    cumulative_blocks = [
        sainte_lague(n_blocks * shard // shards, targets, caps)
        for shard in range(shards + 1)
    ]
    edges = [
        [count * block_size for count in counts] for counts in zip(*cumulative_blocks)
    ]
    epochs = [
        source_edges[-1] // (size or 1) for source_edges, size in zip(edges, sizes)
    ]
    remainders = [
        source_edges[-1] % (size or 1) for source_edges, size in zip(edges, sizes)
    ]
    sources = spark.createDataFrame(
        pa.table(
            [names, sizes, targets, epochs, remainders, edges], schema=_SOURCE_SCHEMA
        )
    )
    quotas = sources.selectExpr(
        "*", f"explode(sequence(0, {shards - 1})) as shard"
    ).selectExpr(
        "source",
        "shard",
        f"(edges[shard + 1] - edges[shard]) div {block_size} as blocks",
    )
    return MixPlan(
        quotas,
        block_size,
        sized_docs,
        _with_start_offset(draws.filter("size > 0")),
        sources,
    )


def _choose_block_words(targets: Sequence[float]) -> int:
    min_target = min((target for target in targets if target), default=0)
    return max(1, min(int(min_target / _BLOCKS_IN_SMALLEST_TARGET), _MAX_BLOCK_WORDS))


def _with_start_offset(draws: DataFrame) -> DataFrame:
    """Add ``start``, each row's word offset within its source when ordered by ``draw``.

    Uses a two-level prefix sum over range buckets (``stretch``). For n rows, each window partition
    holds about sqrt(n) items: either the rows in a bucket or the buckets in a source.
    """

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("size").over(running_window) - col("size")

    bucket_bits = draws.count().bit_length() // 2 + 1
    draws = draws.withColumn("stretch", shiftright("draw", 64 - bucket_bits))
    buckets = draws.groupBy("source", "stretch").agg(expr("sum(size) as size"))
    source_window = Window.partitionBy("source").orderBy("stretch")
    offsets = buckets.select(
        "source", "stretch", exclusive_prefix_sum(source_window).alias("offset")
    )
    bucket_window = Window.partitionBy("source", "stretch").orderBy("draw")
    return join_summary(draws, offsets, ["source", "stretch"]).withColumn(
        "start", col("offset") + exclusive_prefix_sum(bucket_window)
    )


def _offset_duplicate_rows(df: DataFrame, hot: bool | None = None) -> DataFrame:
    """Assign distinct offsets to duplicate rows, which share the same ``draw`` and ``start``."""
    order_by = [xxhash64(col("row").cast("string"))]
    numbered = with_row_number(df, ["source", "draw"], order_by, "place", hot=hot)
    return numbered.withColumn("start", expr("start + (place - 1) * size")).drop(
        "place"
    )
