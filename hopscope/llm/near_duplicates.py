"""Near-duplicate detection using MinHash LSH, an odd-sketch prefilter and exact Jaccard checks.

1. Deduplicate documents with identical shingle sets, using the smallest id as the representative.
2. Assign each LSH bucket an anchor, its smallest id. Buckets with the same anchor form a
   neighbourhood, so every candidate pair shares one and pairs are never materialized as rows.
3. Filter out members with no similar sketch, and join texts only to the remaining members. Each
   task links one neighbourhood, or one block of an oversized neighbourhood plus a shared pivot.
4. In oversized neighbourhoods, prune members whose overlap with other trees is too small to match,
   then relink the rest with the most representative member as the pivot. This resolves templated
   pages and large clusters of near duplicates in a few linear passes.
5. Compare members still outside the largest tree of an oversized neighbourhood with all other
   members, in bounded tiles (pairs of blocks).
6. Merge the spanning trees produced by the tasks into connected components in Spark.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, explode, expr, struct
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from hopscope.llm.columns import ROW_KEY, filter_kept_documents, row_key, text
from hopscope.llm.odd_sketches import SimilarityConfig
from hopscope.llm.tasks import Batches, batched_udf, map_batches, to_byte_buffers
from hopscope.operators.components import with_component
from hopscope.operators.skew import prepare_lookup, join_summary
from hopscope.session import materialize_as_parquet

_SKETCHES = pa.schema(
    {
        "doc_id": pa.int64(),
        "fingerprint": pa.int64(),
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "bands": pa.list_(pa.int64()),
        "sketch": pa.binary(),
    }
)
_MEMBERS = pa.schema(
    {
        "anchor": pa.int64(),
        "doc_id": pa.int64(),
        "fingerprint": pa.int64(),
        "root": pa.int64(),
        "n_shingles": pa.int64(),
        "weight": pa.float64(),
        "sketch": pa.binary(),
        "text": pa.binary(),
    }
)
_MEMBER_KEY = ["anchor", *ROW_KEY]
_SHINGLES = pa.schema([*list(_MEMBERS)[:4], ("shingles", pa.list_(pa.int64()))])
_LINKS = pa.schema({"a": pa.int64(), "b": pa.int64()})

# When sizing blocks, this many shingles count as one additional document.
_SHINGLES_PER_PLACE = 2000
# The sketches for this many blocks cost a task no more than the texts for a single block.
_SCREENED_BLOCKS = 4
# An extra pass costs about this many tiles per block. It only runs if the previous pass reduced
# the tile count to at most this fraction.
_TILES_PER_PASS = 8
_WORTHWHILE_SHARE = 0.75


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 500,
) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the row's connected component. Null texts and texts with
    no words never match. Rows with the same id are treated as one document that has the links of
    all its texts. A row with a null id is assigned to a document with an identical shingle set; if
    there is none, it is kept with a null component. Duplicate rows get identical results, long
    texts are not truncated, empty input returns no rows, and other columns are ignored. Shingles
    are compared by their 64-bit hashes.

    Each task compares at most about twice ``block_size`` documents, or fewer if they are long.
    This bounds task memory without dropping any candidates.
    """
    sketches = materialize_as_parquet(_compute_sketches(docs, similarity))
    duplicate_sets = (
        sketches.where("n_shingles > 0")
        .groupBy("set_digest")
        .agg(expr("min(doc_id) as first_id"), expr("count(*) as copies"))
        .where("copies > 1")
        .drop("copies")
    )
    sketches = join_summary(
        sketches, duplicate_sets, ["set_digest"], "left"
    ).withColumn("node", coalesce("first_id", "doc_id"))
    representatives = sketches.where("doc_id = node and n_shingles > 0")

    members = materialize_as_parquet(_build_neighbourhoods(representatives, block_size))
    max_members = _SCREENED_BLOCKS * block_size
    members = materialize_as_parquet(
        _screened(members, representatives, similarity, max_members)
    )
    link_dfs = _find_links(_loaded(members, representatives, docs), similarity)
    links = materialize_as_parquet(
        reduce(DataFrame.unionByName, link_dfs).where("a != b").distinct()
    )

    nodes = links.selectExpr("explode(array(a, b)) as node").distinct()
    nodes = materialize_as_parquet(with_component(nodes, links, "node"))
    component_ids = nodes.groupBy("component").agg(expr("min(node) as least_id"))
    labelled_nodes = join_summary(nodes, component_ids, ["component"]).drop("component")
    return join_summary(sketches, labelled_nodes, ["node"], "left").selectExpr(
        *ROW_KEY,
        "n_shingles",
        "coalesce(least_id, node) as component_id",
        "doc_id <=> coalesce(least_id, node) as kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per component from :func:`find_near_duplicates`."""
    return filter_kept_documents(docs, find_near_duplicates(docs, similarity))


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*row_key(), text().cast("binary").alias("text"))


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def extract_features(content: bytes) -> tuple[int, bytes, np.ndarray]:
        shingles = similarity.shingles(content)
        return len(shingles), xxh3_128_digest(shingles), similarity.sample(shingles)

    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            sizes, digests, signatures = zip(
                *map(extract_features, batch["text"].to_pylist())
            )
            signatures = np.stack(signatures)
            bands, sketches = list(similarity.band_keys(signatures)), similarity.fold(
                signatures
            )
            feature_columns = [
                sizes,
                digests,
                bands,
                [sketch.tobytes() for sketch in sketches],
            ]
            yield pa.record_batch(
                [*batch.select(ROW_KEY).columns, *feature_columns], _SKETCHES
            )

    return map_batches(_keyed_texts(docs), sketch_batches, _SKETCHES)


def _build_neighbourhoods(representatives: DataFrame, block_size: int) -> DataFrame:
    """Return the members of each anchor's buckets, weighted by the fraction of a block they use."""
    weight = (1 + col("n_shingles") / _SHINGLES_PER_PLACE) / block_size
    doc_bands = representatives.select(
        *ROW_KEY, "n_shingles", explode("bands").alias("band")
    )
    anchors = (
        doc_bands.groupBy("band")
        .agg(expr("min(doc_id) as anchor"), expr("max(doc_id) as last"))
        .where("anchor < last")
        .drop("last")
    )
    members = join_summary(doc_bands, anchors, ["band"])
    return members.select("anchor", *ROW_KEY, weight.alias("weight")).distinct()


def _screened(
    members: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    max_members: int,
) -> DataFrame:
    """Keep members whose sketch is similar to another sketch in their neighbourhood.

    Neighbourhoods larger than ``max_members`` pass through unfiltered.
    """

    def find_candidate_indices(group: list[bytes]) -> np.ndarray:
        sketch_matrix = np.frombuffer(b"".join(group), np.uint8).reshape(len(group), -1)
        is_similar = (
            similarity.estimate(sketch_matrix, sketch_matrix)
            >= similarity.least_estimate
        )
        return np.flatnonzero(is_similar.sum(axis=1) > 1)

    hot_anchors = prepare_lookup(
        members.groupBy("anchor").count().where(f"count > {max_members}")
    )
    candidates = (
        members.join(hot_anchors, "anchor", "left_anti")
        .join(sketches.select(*ROW_KEY, "sketch").distinct(), list(ROW_KEY))
        .groupBy("anchor")
        .agg(collect_list(struct(*ROW_KEY, "weight", "sketch")).alias("group"))
        .withColumn(
            "places",
            batched_udf(find_candidate_indices, pa.list_(pa.int64()))("group.sketch"),
        )
        .selectExpr("anchor", "inline(transform(places, place -> group[place]))")
    )
    return candidates.drop("sketch").unionByName(
        members.join(hot_anchors, "anchor", "left_semi")
    )


def _loaded(members: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """Join texts, sketches and block metadata to members, and initialise each as its own root.

    In an oversized neighbourhood, ``pivot`` is the fingerprint of one of the anchor's texts. Pivots
    and blocks are keyed by fingerprint rather than id, so block sizes stay bounded regardless of
    how many texts share an id.
    """
    texts = join_summary(
        _keyed_texts(docs), members.select(*ROW_KEY).distinct(), ROW_KEY, "semi"
    )
    enriched = (
        texts.distinct()
        .join(
            sketches.select(*ROW_KEY, "n_shingles", "sketch").distinct(), list(ROW_KEY)
        )
        .join(members, list(ROW_KEY))
        .selectExpr("*", "doc_id as root")
    )
    block_plan = members.groupBy("anchor").agg(
        expr("min_by(fingerprint, doc_id) as pivot"),
        expr("ceil(sum(weight)) as blocks"),
    )
    enriched = join_summary(
        enriched, block_plan.where("blocks > 1"), ["anchor"], "left"
    )
    return enriched.fillna({"pivot": 0, "blocks": 1})


def _find_links(
    members: DataFrame, similarity: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield the links found in each pass. The pruning cutoff affects only cost, not results."""
    prev_n_tiles = math.inf
    while True:
        linked = materialize_as_parquet(_link_blocks(members, similarity))
        yield linked.selectExpr("doc_id as a", "root as b")

        pending = linked.where("text is not null")
        tile_plan = prepare_lookup(_plan_tiles(pending))
        n_tiles, n_blocks = tile_plan.selectExpr(
            "sum(loose_blocks * blocks)", "sum(blocks)"
        ).first()
        if not n_tiles:
            return
        pending = pending.join(tile_plan, "anchor")
        if not _TILES_PER_PASS * n_blocks < n_tiles <= _WORTHWHILE_SHARE * prev_n_tiles:
            yield _link_tiles(pending, similarity)
            return
        members = _prune_candidates(pending.select(_MEMBERS.names), similarity)
        prev_n_tiles = n_tiles


def _link_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Merge trees within each block, retaining text only for members with pending comparisons."""

    def link_block(block: pa.Table) -> pa.Table:
        old_roots = block["root"].to_numpy()
        is_pivot = np.equal(block["fingerprint"], block["pivot"])
        roots = merge_roots(block, old_roots, 0, similarity)
        # Use the same root id for the pivot's tree in every block.
        for pivot_idx in np.flatnonzero(is_pivot):
            roots = np.where(roots == roots[pivot_idx], old_roots[pivot_idx], roots)
        columns = dict(zip(block.column_names, block.columns), root=roots)
        is_fully_compared = is_pivot | np.equal(block["blocks"], 1)
        for name in ("sketch", "text"):
            columns[name] = pc.if_else(is_fully_compared, None, columns[name])
        return pa.table([columns[name] for name in _MEMBERS.names], schema=_MEMBERS)

    block_ids = "if(fingerprint = pivot, sequence(0, blocks - 1), array(pmod(fingerprint, blocks)))"
    return (
        members.withColumn("block", explode(expr(block_ids)))
        .groupBy("anchor", "block")
        .applyInArrow(link_block, from_arrow_schema(_MEMBERS))
    )


def _plan_tiles(pending: DataFrame) -> DataFrame:
    """Return the largest tree's root and block counts for each neighbourhood with multiple trees.

    ``loose_blocks`` counts the blocks outside the largest tree, and ``blocks`` is the total.
    """
    trees = pending.groupBy("anchor", "root").agg(expr("sum(weight) as weight"))
    return (
        trees.groupBy("anchor")
        .agg(
            expr("max_by(root, weight) as main_root"),
            expr("ceil(sum(weight) - max(weight)) as loose_blocks"),
            expr("ceil(sum(weight) - max(weight)) + ceil(max(weight)) as blocks"),
        )
        .where("loose_blocks > 0")
    )


def _prune_candidates(pending: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep members that could still match another tree, and select a new pivot.

    A match across trees depends on shingles that occur in multiple trees. A member is pruned only
    if sharing all such shingles with the smallest possible candidate would still fall below the
    threshold. The member with the highest fraction of these shingles becomes the pivot.
    """

    def shingle_batches(batches: Batches) -> Batches:
        for batch in batches:
            shingle_sets = [
                similarity.shingles(doc).view(np.int64)
                for doc in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, shingle_sets], _SHINGLES
            )

    shingles = map_batches(
        pending.select(*_MEMBER_KEY, "root", "text"), shingle_batches, _SHINGLES
    )
    shingles = shingles.selectExpr(*_MEMBER_KEY, "root", "explode(shingles) as shingle")
    shingle_flags = shingles.groupBy("anchor", "shingle").agg(
        expr("min(root) < max(root) as spreads")
    )
    shared = join_summary(
        shingles, shingle_flags.where("spreads"), ["anchor", "shingle"], "semi"
    )
    shared = shared.groupBy(_MEMBER_KEY).agg(expr("count(*) as shared"))

    overlap = col("shared")
    size = col("n_shingles")
    candidates = materialize_as_parquet(
        pending.join(shared, _MEMBER_KEY).where(similarity.reached(overlap, size))
    )
    min_sizes = candidates.groupBy("anchor").agg(F.min(size).alias("smallest"))
    eligible = join_summary(candidates, min_sizes, ["anchor"]).where(
        similarity.reached(overlap, size + col("smallest") - overlap)
    )
    pivots = eligible.groupBy("anchor").agg(
        expr("max_by(fingerprint, shared / n_shingles) as pivot"),
        expr("ceil(sum(weight)) as blocks"),
    )
    return join_summary(eligible, pivots, ["anchor"])


def _link_tiles(pending: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find links from each block outside the largest tree to its neighbourhood's other blocks."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        block_ids = tile["block"].to_numpy()
        old_roots = tile["root"].to_numpy()
        roots = merge_roots(
            tile, old_roots, int(np.searchsorted(block_ids, block_ids[-1])), similarity
        )
        links = np.unique(np.stack([old_roots, roots])[:, old_roots != roots], axis=1)
        return pa.table(list(links), schema=_LINKS)

    main_tree_block = "loose_blocks + pmod(fingerprint, blocks - loose_blocks)"
    return (
        pending.selectExpr(
            *_MEMBERS.names,
            f"if(root = main_root, {main_tree_block}, pmod(fingerprint, loose_blocks)) as block",
            "explode(sequence(0, if(root = main_root, loose_blocks, blocks) - 1)) as partner",
        )
        .selectExpr(
            "*", "least(block, partner) as low", "greatest(block, partner) as high"
        )
        .groupBy("anchor", "low", "high")
        .applyInArrow(link_tile, from_arrow_schema(_LINKS))
    )


def merge_roots(
    members: pa.Table, roots: np.ndarray, split: int, similarity: SimilarityConfig
) -> np.ndarray:
    """Merge the trees of matching ``members``, keeping the smallest root id.

    If ``split`` is nonzero, only compare rows before that index with rows at or after it.
    """
    sketches = to_byte_buffers(members["sketch"].combine_chunks())[0].reshape(
        len(roots), -1
    )
    estimates = similarity.estimate(sketches[split:], sketches[: split or None])
    is_candidate = np.tril(estimates >= similarity.least_estimate, split - 1)
    rows = np.flatnonzero(is_candidate.any(axis=1))
    candidates = np.flatnonzero(is_candidate.any(axis=0))
    if not len(rows):
        return roots
    shingle_sets = _ShingleSets(
        members["text"], np.union1d(rows + split, candidates), similarity
    )

    roots = roots.copy()
    for row in rows:
        member_idx = row + split
        candidates = np.flatnonzero(is_candidate[row])
        # Check the best candidate first: a match avoids comparisons with the rest of its tree.
        for indices in (candidates[[estimates[row, candidates].argmax()]], candidates):
            indices = indices[roots[indices] != roots[member_idx]]
            if len(indices) and len(
                matches := indices[shingle_sets.linked(member_idx, indices)]
            ):
                roots_to_merge = np.append(roots[matches], roots[member_idx])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots


class _ShingleSets:
    """Full shingle sets for selected rows, dictionary-encoded so intersection is a table lookup."""

    def __init__(
        self, texts: pa.ChunkedArray, rows: Sequence[int], similarity: SimilarityConfig
    ):
        shingle_sets = [
            similarity.shingles(content) for content in texts.take(rows).to_pylist()
        ]
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._similarity = similarity
        self._sizes = np.zeros(len(texts), np.int64)
        self._sizes[rows] = [len(shingles) for shingles in shingle_sets]
        self._numbers = np.split(shingle_ids, np.cumsum(self._sizes)[:-1])
        self._marks = np.zeros(len(unique_shingles), np.int32)

    def linked(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the ``candidates`` whose similarity to ``row`` meets the threshold."""
        sizes = self._sizes[candidates]
        self._marks[self._numbers[row]] = 1
        hits = self._marks.take(
            np.concatenate([self._numbers[idx] for idx in candidates.tolist()])
        )
        self._marks[self._numbers[row]] = 0
        overlap = np.add.reduceat(
            hits, np.cumsum(sizes) - sizes, dtype=np.int32
        ).astype(np.int64)
        return self._similarity.reached(overlap, self._sizes[row] + sizes - overlap)
