"""Hard negative mining: find rows with a different label that score almost as high as a positive.

The positive and negative searches are both exact. Anchors and candidates are hash-partitioned by
id into blocks of bounded size, independent of their labels and vectors. A task runs the threshold
algorithm on a tile (one anchor block and one candidate block), and Spark merges the per-tile top-k
results. The search for positives is restricted to the anchor's label.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hopscope.llm.tasks import ship_package
from hopscope.llm.threshold_search import ScoreWindow, SortedLists
from hopscope.operators.ordering import top_n_per_group
from hopscope.operators.skew import with_join_hint
from hopscope.session import materialize, materialize_as_parquet

# An inner product fits in 64 bits if both vectors have a squared norm below this value.
_MAX_SCORE = 2**62
_MAX_TASKS = 100_000
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(
        ("anchor_id", "positive_id", "positive_score", "vec_id", "score"), pa.int64()
    )
)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_size: int = 16_384,
) -> DataFrame:
    """Find the top ``n_negatives`` hard negatives for each of an anchor's top ``n_positives``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Each component x is quantised to
    floor(``scale`` * x), and a row's score is its inner product with the anchor. Positives are the
    other rows with the anchor's label. Negatives have a different label and score within
    ``percent_range`` (inclusive) of the positive's score, so a positive scoring below 0 has none.
    Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id`` and both scores.

    Ties go to the smaller id. A row is dropped if its id, label or vector is null, if a component
    is null or non-finite, or if its scaled norm is at least 2 ** 31, since scores could then
    overflow. Rows are deduplicated by id, keeping the smallest by label and vector. Shorter
    vectors are zero-padded. Empty input gives empty output, and other columns are used only by
    ``is_anchor``. ``block_size`` bounds memory per task and does not affect the result.
    """
    if min(n_positives, n_negatives, scale, block_size) < 1:
        raise ValueError("the counts, the scale and the block size must be positive")
    if not 0 <= percent_range[0] < percent_range[1] <= 100:
        raise ValueError("the percents must ascend between 0 and 100")
    ship_package(embeddings.sparkSession)
    candidates = materialize_as_parquet(
        _quantise_embeddings(embeddings, is_anchor, scale).withColumn(
            "everyone", lit("")
        )
    )
    anchors = candidates.where("is_anchor")

    unbounded = f"struct(0L positive_id, 0L positive_score, {-_MAX_SCORE} low, {_MAX_SCORE} high)"
    queries = anchors.withColumn("windows", expr(f"array({unbounded})"))
    positives = _search_top_k(
        candidates, queries, "label", "vec_id", n_positives, block_size
    )

    low, high = (
        f"cast(score as decimal(19)) * {percent} / 100" for percent in percent_range
    )
    window = expr(
        "struct(vec_id positive_id, score positive_score, "
        f"bigint(ceil({low})) low, bigint(floor({high})) high)"
    )
    windows = positives.groupBy("anchor_id").agg(collect_list(window).alias("windows"))
    queries = anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    return _search_top_k(
        candidates, queries, "everyone", "label", n_negatives, block_size
    ).selectExpr(
        *("anchor_id", "positive_id", "rank", "vec_id as negative_id"),
        *("positive_score", "score as negative_score"),
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = embeddings.select(
        col("vec_id").cast("bigint"),
        col("label").cast("string"),
        transform("embedding", lambda x: x.cast("double") * scale).alias("scaled"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    # The norm check also rejects vectors with a null, infinite or NaN component.
    squared_norm = aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x)
    row = expr(
        "min(struct(label, transform(scaled, x -> floor(x)) as vector, is_anchor)) as row"
    )
    valid_rows = scaled.dropna().where(squared_norm < float(_MAX_SCORE))
    return valid_rows.groupBy("vec_id").agg(row).select("vec_id", "row.*")


def _search_top_k(
    candidates: DataFrame,
    anchors: DataFrame,
    pool_col: str,
    exclude_col: str,
    k: int,
    block_size: int,
) -> DataFrame:
    """Return the ranked top ``k`` candidates in each of an anchor's score ``windows``.

    A candidate must match the anchor on ``pool_col`` and differ from it on ``exclude_col``.
    """
    block_counts = materialize(
        candidates.groupBy(col(pool_col).alias("pool"))
        .agg(
            expr(f"int(ceil(count(*) / {block_size})) as row_blocks"),
            expr(f"int(ceil(count_if(is_anchor) / {block_size})) as anchor_blocks"),
        )
        .where("anchor_blocks > 0")
    )
    n_pools, n_tiles = block_counts.selectExpr(
        "count(*)", "sum(bigint(row_blocks) * anchor_blocks)"
    ).first()

    def assign_tiles(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        return (
            df.withColumn("pool", col(pool_col))
            .join(with_join_hint(block_counts, n_pools), "pool")
            .withColumn(block_col, expr(f"int(pmod(xxhash64(vec_id), {block_col}s))"))
            .withColumn(
                other_block_col, expr(f"explode(sequence(0, {other_block_col}s - 1))")
            )
            .drop("is_anchor", "row_blocks", "anchor_blocks")
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        matches = np.array(list(_top_k_in_tile(tile, exclude_col, k)), np.int64)
        return pa.table(
            list(matches.reshape(-1, len(_MATCH_SCHEMA)).T), schema=_MATCH_SCHEMA
        )

    tile_keys = ["pool", "row_block", "anchor_block"]
    matches = (
        assign_tiles(candidates, "row_block", "anchor_block")
        .unionByName(
            assign_tiles(anchors, "anchor_block", "row_block"), allowMissingColumns=True
        )
        # Tiles are small but compute-heavy, so Spark would otherwise coalesce many into one task.
        .repartition(min(2 * (n_tiles or 1), _MAX_TASKS), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(search_tile, from_arrow_schema(_MATCH_SCHEMA))
    )
    order_by = [desc("score"), "vec_id"]
    return top_n_per_group(matches, ["anchor_id", "positive_id"], order_by, k, "rank")


def _top_k_in_tile(
    tile: pa.Table, exclude_col: str, k: int
) -> Iterator[tuple[int, ...]]:
    tile = tile.sort_by("vec_id")
    is_anchor = tile["windows"].is_valid().to_numpy()
    if is_anchor.all() or not is_anchor.any():
        return
    ids = tile["vec_id"].to_numpy()
    vectors = _to_matrix(tile["vector"].combine_chunks())
    group_codes = pc.dictionary_encode(
        tile[exclude_col].combine_chunks()
    ).indices.to_numpy()
    sorted_lists = SortedLists(
        vectors[~is_anchor], int(np.abs(vectors[is_anchor]).max())
    )
    candidate_ids = ids[~is_anchor]
    candidate_codes = group_codes[~is_anchor]
    for anchor in np.flatnonzero(is_anchor):
        window_specs = tile["windows"][anchor].as_py()
        windows = [ScoreWindow(spec["low"], spec["high"], k) for spec in window_specs]
        sorted_lists.search(
            vectors[anchor], candidate_codes != group_codes[anchor], windows
        )
        for spec, window in zip(window_specs, windows):
            for hit in zip(candidate_ids[window.rows], window.scores):
                yield ids[anchor], spec["positive_id"], spec["positive_score"], *hit


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
