"""Traverse graphs of linked ids in a number of iterations logarithmic in the path length.

Each iteration is materialized to the shared folder to truncate lineage and survive executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfeed.operators.lookup import LookupTable
from fleetfeed.session import materialize_with_metrics

# Walk state: `at` is the current node after `n_moves` hops. `low` is the smallest node departed
# from, reached after `low_move` hops. A walk is finished once `ended` or `ring_size` is set.
_INITIAL_WALK_SQL = """struct(
    next AS at, 1L AS n_moves, node AS low, 0L AS low_move,
    CAST(NULL AS bigint) AS ring_size, false AS ended
) AS walk"""

_WALK_FINISHED_SQL = "(walk.ended OR walk.ring_size IS NOT NULL)"

# Pointer jumping: extend each walk with `ahead`, the walk that starts at its current node. If both
# have the same smallest node, that node was visited twice, exactly one cycle length apart.
_ADVANCE_WALK_SQL = f"""CASE
    WHEN {_WALK_FINISHED_SQL} THEN walk
    WHEN ahead IS NULL THEN struct(
        walk.at, walk.n_moves, walk.low, walk.low_move, walk.ring_size, true AS ended)
    ELSE struct(
        ahead.at,
        walk.n_moves + ahead.n_moves AS n_moves,
        if(ahead.ring_size IS NULL, least(walk.low, ahead.low), ahead.low) AS low,
        if(ahead.low < walk.low, walk.n_moves + ahead.low_move, walk.low_move) AS low_move,
        coalesce(
            ahead.ring_size,
            if(ahead.low = walk.low, walk.n_moves + ahead.low_move - walk.low_move, NULL)
        ) AS ring_size,
        ahead.ended)
END AS walk"""

# Extra joins against an already broadcast table are cheap and reduce the number of iterations.
JOINS_PER_BROADCAST = 5


def follow_links(links: DataFrame) -> DataFrame:
    """Follow `next` from each `node` until reaching a terminal node or a cycle.

    Each node must have at most one outgoing link. Returns `node` with either `final` and `n_moves`,
    or `ring` (the cycle's smallest node) and `ring_size`. Each iteration at least doubles the walk
    length.
    """
    walks = links.selectExpr("node", _INITIAL_WALK_SQL)
    while True:
        walk_table = LookupTable.of(
            walks, n_open=F.expr(f"count_if(NOT {_WALK_FINISHED_SQL})")
        )
        walks = walk_table.entries
        if not walk_table.measures["n_open"]:
            break
        next_walks = walk_table.narrowed(
            lambda df: df.selectExpr("node AS via", "walk AS ahead")
        )
        for _ in range(JOINS_PER_BROADCAST if walk_table.is_small else 1):
            keyed_walks = walks.selectExpr(
                "*", f"if({_WALK_FINISHED_SQL}, node, walk.at) AS via"
            )
            walks = next_walks.attach(
                keyed_walks, ["via"], spread_by="node"
            ).selectExpr("node", _ADVANCE_WALK_SQL)
    return walks.selectExpr(
        "node",
        "if(walk.ended, walk.at, NULL) AS final",
        "if(walk.ended, walk.n_moves, NULL) AS n_moves",
        "if(walk.ended, NULL, walk.low) AS ring",
        "walk.ring_size",
    )


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with `component`, the smallest node in its connected component.

    `edges` has the columns `a` and `b`. Each iteration links every node to its smallest neighbour,
    if smaller than itself, and contracts the resulting trees to their roots. Every two iterations
    at least halve the number of nodes that still have an edge.
    """
    labelled = nodes.withColumn("component", F.col("node"))
    while True:
        edges, metrics = materialize_with_metrics(
            edges.filter("a != b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct(),
            n_edges=F.count("*"),
        )
        if not metrics["n_edges"]:
            return labelled
        parent_links = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("next")
        )
        roots = LookupTable.of(follow_links(parent_links).select("node", "final"))
        edges = _replace_with_root(
            _replace_with_root(edges, "a", roots, "b"), "b", roots, "a"
        )
        labelled = _replace_with_root(labelled, "component", roots, "node")


def _replace_with_root(
    df: DataFrame, column: str, roots: LookupTable, spread_by: str
) -> DataFrame:
    root_lookup = roots.narrowed(
        lambda entries: entries.withColumnRenamed("node", column)
    )
    joined = root_lookup.attach(df, [column], spread_by=spread_by)
    return joined.withColumn(column, F.coalesce("final", column)).drop("final")
