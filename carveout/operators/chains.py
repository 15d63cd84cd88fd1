"""Traverse reference chains of any length, including cycles, by pointer jumping.

A row has one value per foreign key, so in ``edges_df`` every ``node`` has at most one ``next``.
Self-joining such edges never increases the row count, and after k joins each node points 2^k hops
ahead. A chain of a million rows therefore takes twenty iterations instead of a million. Each
iteration is materialized to shared scratch storage, so losing an executor only recomputes part of
one iteration.
"""

from collections.abc import Iterator
from itertools import count, islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carveout.functions.frames import union_all
from carveout.operators.joins import lookup_join
from carveout.sources.scratch import materialize, materialize_counting, materialized

# Most searches converge within a few iterations, too soon to justify building shortcut edges.
PASSES_WITHOUT_SHORTCUTS = 4
MAX_SHORTCUT_DOUBLINGS = 24


def find_chain_ends(edges_df: DataFrame) -> DataFrame:
    """Return the chain ``end`` and its ``distance`` for each ``node`` that points to another node.

    A chain ends at a node with no outgoing edge or with a self-loop. If it enters a longer cycle,
    its end is the cycle's minimum node and the distance is null. Two nodes are weakly connected if
    and only if they have the same end or one is the other's end.
    """
    initial_df = edges_df.filter(F.col("node") != F.col("next")).select(
        "node",
        F.col("next").alias("end"),
        F.lit(1).cast("bigint").alias("distance"),
        F.col("next").alias("lowest"),
        F.lit(False).alias("done"),
    )
    is_active = ~F.col("done")
    state_df, active_count = materialize_counting(initial_df, "chain", is_active)
    finished_dfs: list[DataFrame] = []
    while active_count:
        next_state_df = _pointer_jump(
            state_df.filter(is_active), union_all([state_df, *finished_dfs])
        )
        finished_dfs.append(state_df.filter("done"))
        state_df, active_count = materialize_counting(next_state_df, "chain", is_active)
    return union_all([state_df, *finished_dfs]).select("node", "end", "distance")


def _pointer_jump(active_df: DataFrame, all_paths_df: DataFrame) -> DataFrame:
    """Extend each active path with the path that starts at its current end node.

    If both segments have the same minimum node, the path has traversed a full cycle.
    """
    successors_df = all_paths_df.select(
        "node", F.struct("end", "distance", "lowest", "done").alias("ahead")
    )
    successor = F.col("ahead")
    is_terminal = successor.isNull()
    is_cycle = ~successor.done & (successor.lowest == F.col("lowest"))
    end = (
        F.when(is_terminal, F.col("end"))
        .when(is_cycle, F.col("lowest"))
        .otherwise(successor.end)
    )
    distance = F.when(is_terminal, F.col("distance")).when(
        ~is_cycle, F.col("distance") + successor.distance
    )
    return lookup_join(active_df, successors_df, {"end": "node"}).select(
        "node",
        end.alias("end"),
        distance.alias("distance"),
        F.least("lowest", successor.lowest).alias("lowest"),
        (is_terminal | successor.done | is_cycle).alias("done"),
    )


def find_reachable_nodes(edges_df: DataFrame, start_nodes_df: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from the start nodes, with its shortest ``distance``.

    Each iteration begins with all nodes closer than the current jump length and doubles that range.
    """
    initial_df = (
        start_nodes_df.select("node")
        .distinct()
        .withColumn("distance", F.lit(0).cast("bigint"))
    )
    frontiers = [materialize(initial_df, "reached")]
    jumps_df = materialize(edges_df.filter(F.col("node") != F.col("next")), "jumps")
    for level in count():
        visited_df = union_all(frontiers)
        candidates_df = (
            lookup_join(visited_df, jumps_df, ["node"], "inner", sample=False)
            .groupBy(F.col("next").alias("node"))
            .agg((F.min("distance") + 2**level).alias("distance"))
        )
        unvisited_df = lookup_join(
            candidates_df, visited_df.select("node"), ["node"], "anti", sample=False
        )
        frontier_df, frontier_size = materialize_counting(
            unvisited_df, "reached", F.lit(True)
        )
        if not frontier_size:
            return visited_df
        frontiers.append(frontier_df)
        jumps_df = materialize(_double_jumps(jumps_df), "jumps")


def find_nearest_sources(arcs_df: DataFrame, offers: DataFrame) -> DataFrame:
    """Find each node's nearest source by propagating the seed ``offers`` (node, hops, source).

    The candidate with the fewest hops wins, with ties broken by the lowest source. ``arcs_df``
    (node, next, chained) lists every edge in both directions and marks at most one arc per node as
    ``chained``. Long-running searches add shortcut edges of doubling length, both along those
    chains and along other paths. Each iteration stores only the nodes that it improves.
    """
    shortcut_iters = [_chain_shortcuts(arcs_df), _path_shortcuts(arcs_df)]
    edge_dfs = [arcs_df.select("node", "next", F.lit(1).alias("length"))]
    frontier_df, frontier_size = materialize_counting(
        _min_candidate_per_node(offers), "nearest", F.lit(True)
    )
    frontiers = [frontier_df]
    for iteration in count(1):
        if not frontier_size:
            return _min_candidate_per_node(union_all(frontiers))
        if iteration > PASSES_WITHOUT_SHORTCUTS:
            edge_dfs += (
                shortcuts_df
                for shortcut_iter in shortcut_iters
                for shortcuts_df in islice(shortcut_iter, 1)
            )
        propagated_df = lookup_join(
            union_all(edge_dfs), frontier_df, ["node"], "inner"
        ).select(
            F.col("next").alias("node"),
            (F.col("hops") + F.col("length")).alias("hops"),
            "source",
        )
        with materialized(
            _min_candidate_per_node(propagated_df), "offers"
        ) as candidates_df:
            existing_df = lookup_join(
                union_all(frontiers),
                candidates_df.select("node"),
                ["node"],
                "semi",
                False,
            )
            # Existing rows have a null "fresh" flag, which sorts first, so they win ties.
            combined_df = union_all(
                [candidates_df.withColumn("fresh", F.lit(True)), existing_df], fill=True
            )
            improved_df = (
                _min_candidate_per_node(combined_df).filter("fresh").drop("fresh")
            )
            frontier_df, frontier_size = materialize_counting(
                improved_df, "nearest", F.lit(True)
            )
        frontiers.append(frontier_df)


def _min_candidate_per_node(offers: DataFrame) -> DataFrame:
    """Return the minimum row per node, comparing the remaining columns in schema order."""
    min_candidate = F.min(F.struct(*offers.drop("node").columns))
    return (
        offers.groupBy("node").agg(min_candidate.alias("best")).select("node", "best.*")
    )


def _chain_shortcuts(arcs_df: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges of length 2, 4, 8, ... in both directions along the chains."""
    forward = F.struct("node", "next")
    backward = F.struct(F.col("next").alias("node"), F.col("node").alias("next"))
    for jumps_df in _iter_doubled_jumps(
        arcs_df.filter("chained").select("node", "next")
    ):
        yield jumps_df.select(F.inline(F.array(forward, backward)), "length")


def _path_shortcuts(arcs_df: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges of length 2, 4, 8, ... along non-backtracking walks.

    Each arc gets one successor arc, towards the highest-degree neighbour to avoid dead ends, so the
    arcs themselves form chains. Every walk exists in the graph, so a poor choice of successor can
    add iterations but never changes the result.
    """
    arcs_df = materialize(arcs_df.select("node", "next").distinct(), "arcs")
    degrees_df = arcs_df.groupBy("node").agg(F.count("*").alias("degree"))
    neighbour_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("degree"), "next")
    )
    second_neighbour = F.when(F.col("preference") == 2, F.col("next"))
    top_neighbours_df = (
        lookup_join(arcs_df, degrees_df, {"next": "node"}, "inner")
        .withColumn("preference", neighbour_rank)
        .filter("preference <= 2")
        .groupBy("node")
        .agg(
            F.min_by("next", "preference").alias("first"),
            F.max(second_neighbour).alias("second"),
        )
    )
    next_hop = F.when(F.col("first") != F.col("node"), F.col("first")).otherwise(
        F.col("second")
    )
    transitions_df = lookup_join(
        arcs_df, top_neighbours_df, {"next": "node"}, "inner"
    ).filter(next_hop.isNotNull())
    transitions_df = transitions_df.select(
        F.struct("node", "next").alias("node"),
        F.struct(F.col("next").alias("node"), next_hop.alias("next")).alias("next"),
    )
    for jumps_df in _iter_doubled_jumps(materialize(transitions_df, "jumps")):
        yield jumps_df.select("node.node", F.col("next.node").alias("next"), "length")


def _iter_doubled_jumps(jumps_df: DataFrame) -> Iterator[DataFrame]:
    """Yield jumps of doubling ``length`` until none remain or the doubling limit is reached."""
    for level in range(1, MAX_SHORTCUT_DOUBLINGS + 1):
        jumps_df, jump_count = materialize_counting(
            _double_jumps(jumps_df), "jumps", F.lit(True)
        )
        if not jump_count:
            return
        yield jumps_df.withColumn("length", F.lit(2**level))


def _double_jumps(jumps_df: DataFrame) -> DataFrame:
    """Self-join jumps to double their length. Drop self-loops, which are on no shortest path."""
    successors_df = jumps_df.select("node", F.col("next").alias("beyond"))
    return (
        lookup_join(jumps_df, successors_df, {"next": "node"}, "inner")
        .select("node", F.col("beyond").alias("next"))
        .filter(F.col("node") != F.col("next"))
    )
