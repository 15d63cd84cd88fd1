"""Approximate maximum inner product search (MIPS) over balanced posting lists.

The design follows SPANN (Chen et al., 2021). Vectors are clustered into many small posting lists of
similar size, and boundary vectors are replicated across several lists. Only the centroids are held
in memory, as a graph. Each query runs a beam search over the graph, prunes lists by their distance
ratio to the nearest centroid, and is scored exactly against the members of the remaining lists.

MIPS is reduced to nearest neighbour search by appending a coordinate that gives all vectors the
same norm. The beam width and distance ratio are tuned to the smallest values that reach the target
recall on a sample of the queries, using brute-force search over all rows as ground truth.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carveout.functions.hashing import unit_hash
from carveout.llm.centroids import MAX_REPLICAS, CentroidGraph, l2_normalize
from carveout.llm.cluster import distribute_library, checkpoint_to_storage
from carveout.llm.texts import counts_to_offsets, expand_group_indices

NEIGHBOURS = 20
TARGET_RECALL = 0.96
LIST_SIZE = 32
MAX_TRAINING_VECTORS = 32_768
TRAINING_VECTORS_PER_LIST = 4
TUNING_QUERIES = 200

# Each posting list's members and queries are split into blocks of about this size, and each call
# scores one pair of blocks. This spreads a skewed list over many tasks without dropping any pairs.
TILE_SIDE = 1024

_HITS = "query_id bigint, hits array<struct<negated: double, vec_id: bigint>>"
_RESULT = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class ProbeConfig:
    """Beam width, maximum distance ratio, and the recall measured with those settings."""

    width: int
    ratio: float
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """Inverted index. ``postings`` has ``vec_id``, ``embedding`` and ``lists`` (nearest first)."""

    postings: DataFrame
    graph: Broadcast | None
    dimensions: int

    def search(
        self,
        queries: DataFrame,
        k: int = NEIGHBOURS,
        target_recall: float = TARGET_RECALL,
    ) -> DataFrame:
        """Return the approximate top ``k`` per query as (query_id, rank, vec_id, score).

        ``queries`` has ``vec_id`` and ``embedding`` columns and is filtered like the indexed
        vectors. A query never matches its own id, and always gets ``k`` rows if that many other
        vectors exist. The score is the inner product, summed sequentially in double precision.
        Ranks start at 1, with ties broken by lowest id. The result is empty if there are no valid
        queries or vectors.
        """
        queries = checkpoint_to_storage(
            filter_valid_vectors(queries, self.dimensions), "queries"
        )
        if self.graph is None or queries.isEmpty():
            return queries.sparkSession.createDataFrame([], _RESULT)
        # Duplicate vectors tie on score, so only their k + 1 lowest ids can appear in any top k.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        members = (
            self.postings.withColumn("copy", duplicate_rank)
            .filter(F.col("copy") <= k + 1)
            .drop("copy")
        )
        members = checkpoint_to_storage(members, "members")
        probe_config = tune_probe_config(
            members, self.graph.value, queries, k, target_recall
        )
        probes = checkpoint_to_storage(
            _route_queries(queries, members, self.graph, probe_config, k), "probes"
        )
        return _merge_top_k(_score_lists(members, probes, k), k)


def build_index(
    vectors: DataFrame,
    list_size: int = LIST_SIZE,
    max_training_vectors: int = MAX_TRAINING_VECTORS,
) -> VectorIndex:
    """Index every valid row of ``vectors`` (vec_id, embedding); other columns are ignored.

    The index uses the most common dimensionality among the valid vectors. Centroids are fitted on a
    hash-based sample of at most ``max_training_vectors`` rows. There is one posting list per
    ``list_size`` rows, capped at one per four training vectors to bound the broadcast graph's size.
    """
    spark = vectors.sparkSession
    distribute_library(spark)
    valid_df = checkpoint_to_storage(filter_valid_vectors(vectors), "vectors")
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    stats = (
        valid_df.groupBy(F.size("embedding").alias("dimensions"))
        .agg(F.count("*").alias("rows"), F.max(norm))
        .orderBy(F.desc("rows"), "dimensions")
        .first()
    )
    if stats is None:
        return VectorIndex(
            valid_df.withColumn("lists", F.array().cast("array<int>")), None, 0
        )
    dimensions, num_rows, max_norm = stats
    valid_df = valid_df.filter(F.size("embedding") == dimensions)
    sample = _augment_to_unit_norm(
        _to_matrix(_sample_vectors(valid_df, num_rows, max_training_vectors)) / max_norm
    )
    sample = np.unique(sample, axis=0)
    num_lists = max(
        1, min(num_rows // list_size, len(sample) // TRAINING_VECTORS_PER_LIST)
    )
    graph = spark.sparkContext.broadcast(CentroidGraph.fit(sample, num_lists))
    postings = _assign_lists(
        valid_df,
        lambda matrix: graph.value.assign(_augment_to_unit_norm(matrix / max_norm)),
    )
    return VectorIndex(checkpoint_to_storage(postings, "postings"), graph, dimensions)


def filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    """Drop invalid rows and deduplicate by id, keeping the embedding that sorts first.

    A row is invalid if its id is null, or if its vector is null, empty or all zeros, contains a
    null or non-finite component, or doesn't match ``dimensions`` (when given).
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    if dimensions is not None:
        is_valid &= F.size("embedding") == dimensions
    by_id = vectors.filter(is_valid).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    return by_id.agg(F.min("embedding").alias("embedding"))


def exact_neighbours(
    vectors: DataFrame, queries: pa.Table, k: int = NEIGHBOURS
) -> DataFrame:
    """Return the exact top ``k`` for a small batch of queries by brute force over all rows."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_hits(queries, batch, k).to_batches()

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("negated", "vec_id")
    )
    return (
        vectors.select("vec_id", "embedding")
        .mapInArrow(score_batches, _HITS)
        .select("query_id", F.inline("hits"))
        .select(
            "query_id",
            rank.alias("rank"),
            "vec_id",
            (0.0 - F.col("negated")).alias("score"),
        )
        .filter(F.col("rank") <= k)
    )


def tune_probe_config(
    members: DataFrame,
    graph: CentroidGraph,
    queries: DataFrame,
    k: int,
    target_recall: float,
) -> ProbeConfig:
    """Find the cheapest probe settings that reach ``target_recall`` on a sample of the queries."""
    sample = _sample_vectors(queries, queries.count(), TUNING_QUERIES).sort_by("vec_id")
    ground_truth = exact_neighbours(members, sample, k).select("query_id", "vec_id")
    ground_truth = (
        members.select("vec_id", "lists")
        .join(F.broadcast(ground_truth), "vec_id")
        .toArrow()
    )
    if not ground_truth.num_rows:
        return ProbeConfig(1, 1.0, 1.0)
    neighbour_lists = ground_truth["lists"].combine_chunks()
    query_idx = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    neighbour_idx, _ = expand_group_indices(neighbour_lists.value_lengths().to_numpy())
    points = _augment_to_unit_norm(l2_normalize(_to_matrix(sample)))
    width = MAX_REPLICAS
    while True:
        lists, distances = graph.nearest(points, width)
        ratios = np.full((len(points), len(graph.centroids)), np.inf)
        np.put_along_axis(ratios, lists, graph.ratios(distances), axis=1)
        required_ratios = np.full(ground_truth.num_rows, np.inf)
        np.minimum.at(
            required_ratios,
            neighbour_idx,
            ratios[query_idx[neighbour_idx], neighbour_lists.flatten().to_numpy()],
        )
        # Beam search may use up to half of the recall loss budget; ratio pruning gets the rest.
        if np.isinf(required_ratios).mean() <= (1 - target_recall) / 2:
            ratio = max(
                1.0, float(np.quantile(required_ratios, target_recall, method="higher"))
            )
            return ProbeConfig(width, ratio, float(np.mean(required_ratios <= ratio)))
        width *= 2


def _route_queries(
    queries: DataFrame,
    members: DataFrame,
    graph: Broadcast,
    probe_config: ProbeConfig,
    k: int,
) -> DataFrame:
    """Add the ``lists`` to probe: those within the ratio, plus enough to cover k other vectors."""
    list_sizes = np.zeros(len(graph.value.centroids), np.int64)
    for primary_list, count in members.groupBy(F.col("lists")[0]).count().collect():
        list_sizes[primary_list] = count

    def select_lists(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = _augment_to_unit_norm(l2_normalize(matrix))
        width = probe_config.width
        while True:
            lists, distances = graph.value.nearest(points, width)
            cumulative_sizes = np.cumsum(list_sizes[lists], axis=1)
            if width >= len(list_sizes) or (cumulative_sizes[:, -1] > k).all():
                within_ratio = graph.value.ratios(distances) <= probe_config.ratio
                return lists, within_ratio | (cumulative_sizes - list_sizes[lists] <= k)
            width *= 2

    return _assign_lists(queries, select_lists)


def _assign_lists(vectors: DataFrame, select_lists) -> DataFrame:
    """Add a ``lists`` column. ``select_lists`` returns candidate list ids and a selection mask."""

    @F.arrow_udf("array<int>")
    def compute_list_ids(embeddings: pa.Array) -> pa.Array:
        lists, mask = select_lists(_to_matrix(pa.table({"embedding": embeddings})))
        offsets = pa.array(counts_to_offsets(mask.sum(axis=1)), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(lists[mask], pa.int32()))

    return vectors.withColumn("lists", compute_list_ids("embedding"))


def _score_lists(members: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits per tile of each posting list it probes."""

    def count_blocks(rows: DataFrame, output_col: str) -> DataFrame:
        by_list = rows.select(F.explode("lists").alias("list")).groupBy("list")
        return by_list.agg(F.ceil(F.count("*") / TILE_SIDE).alias(output_col))

    # Safe to broadcast: one row per posting list, so no larger than the centroid graph.
    grid = F.broadcast(
        count_blocks(members, "rows").join(count_blocks(probes, "columns"), "list")
    )

    def group_by_tile(rows: DataFrame, split_axis: str, replicate_axis: str):
        return (
            rows.select("vec_id", "embedding", F.explode("lists").alias("list"))
            .join(grid, "list")
            .withColumn(split_axis, F.pmod(F.xxhash64("vec_id"), F.col(split_axis)))
            .withColumn(
                replicate_axis,
                F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)),
            )
            .groupBy("list", "rows", "columns")
        )

    tiles = group_by_tile(probes, "columns", "rows").cogroup(
        group_by_tile(members, "rows", "columns")
    )
    return tiles.applyInArrow(
        lambda queries, vectors: _top_k_hits(queries, vectors, k), _HITS
    )


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Merge and deduplicate each query's hits. A vector appears at most once per replica."""
    sorted_hits = F.sort_array(F.flatten(F.collect_list("hits")))
    top_k = F.slice(F.array_distinct(F.slice(sorted_hits, 1, k * MAX_REPLICAS)), 1, k)
    return (
        hits.groupBy("query_id")
        .agg(top_k.alias("best"))
        .select("query_id", F.posexplode("best"))
        .select(
            "query_id",
            (F.col("pos") + 1).alias("rank"),
            "col.vec_id",
            (0.0 - F.col("col.negated")).alias("score"),
        )
    )


def _top_k_hits(
    queries: pa.Table, vectors: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return each query's top ``k`` vectors, with scores negated so the best sort first."""
    query_ids = queries["vec_id"].to_numpy()
    vector_ids = vectors["vec_id"].to_numpy()
    query_idx = vector_idx = np.zeros(0, int)
    scores = np.zeros(0)
    if len(query_ids) and len(vector_ids):
        query_matrix = _to_matrix(queries)
        vector_matrix = _to_matrix(vectors)
        query_idx, vector_idx = _select_candidates(
            query_matrix, vector_matrix, query_ids[:, None] != vector_ids, k
        )
        scores = sum(
            q[query_idx] * v[vector_idx]
            for q, v in zip(query_matrix.T, vector_matrix.T)
        )
    order = np.lexsort((vector_ids[vector_idx], -scores, query_idx))
    counts = np.bincount(query_idx, minlength=len(query_ids))
    order = order[expand_group_indices(counts)[1] < k]
    fields = {"negated": 0 - scores[order], "vec_id": vector_ids[vector_idx[order]]}
    hits = pa.record_batch(fields).to_struct_array()
    offsets = pa.array(counts_to_offsets(np.minimum(counts, k)), pa.int32())
    return pa.table(
        {"query_id": query_ids, "hits": pa.ListArray.from_arrays(offsets, hits)}
    )


def _select_candidates(
    queries: np.ndarray, vectors: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs that may be in the top ``k``, allowing for matmul rounding error."""
    approx_scores = np.where(allowed, queries @ vectors.T, -np.inf)
    kth = max(0, len(vectors) - k)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    return np.nonzero(allowed & (approx_scores >= threshold[:, None]))


def _sample_vectors(vectors: DataFrame, rows: int, limit: int) -> pa.Table:
    sample_key = unit_hash(F.col("vec_id"))
    return (
        vectors.filter(sample_key < limit / rows)
        .orderBy(sample_key)
        .limit(limit)
        .toArrow()
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(rows["embedding"])
    return (
        values.to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(rows.num_rows, -1)
    )


def _augment_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    """Append a coordinate that gives each vector unit norm. Input norms must be at most 1."""
    extra_coordinate = np.sqrt(
        np.maximum(0, 1 - np.einsum("ij,ij->i", vectors, vectors))
    )
    return np.column_stack([vectors, extra_coordinate]).astype(np.float32)
