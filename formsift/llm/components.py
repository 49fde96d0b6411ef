"""Connected components via alternating large-star and small-star steps, using only DataFrame operations.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Every edge points from a node to a
smaller one, the edge count never grows, and the number of steps is polylogarithmic.
"""

from dataclasses import replace
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.llm.joins import salted_join, materialize
from formsift.operators.sizing import ONE_TASK_ROWS, MeasuredTable
from formsift.sources.outputs import release_materialized


def _with_min_neighbour(links: MeasuredTable, end: str) -> DataFrame:
    """Add ``least``, the smallest out-neighbour of each edge's ``end`` node, or null if it has none."""
    edges = links.gathered().select("node", "component")
    min_neighbours = edges.groupBy(F.col("node").alias(end)).agg(
        F.min("component").alias("least")
    )
    if links.n_rows <= ONE_TASK_ROWS:
        return edges.join(min_neighbours.hint("merge"), end, "left")
    return salted_join(edges, min_neighbours, [end], "left")


def _large_star(links: MeasuredTable) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    return _with_min_neighbour(links, "component").select(
        "node",
        F.coalesce("least", "component").alias("component"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(links: MeasuredTable) -> DataFrame:
    """Reconnect each node's smaller neighbours to its smallest neighbour."""
    moved = F.col("component") != F.col("least")
    node = F.when(moved, F.col("component")).otherwise(F.col("node"))
    relinked = (
        _with_min_neighbour(links, "node")
        .select(node, "least", moved)
        .toDF("node", "component", "moved")
    )
    return relinked.groupBy("node", "component").agg(F.max("moved").alias("moved"))


def connected_components(edges: DataFrame) -> MeasuredTable:
    """Return each ``node`` with its ``component``, the smallest node connected to it. Those root nodes are omitted.

    ``edges`` must have two columns of the same orderable type. Direction, duplicate edges, self-loops and edges
    with a null endpoint are ignored.
    """
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "component"
    )
    links = materialize(edges.select(*endpoints).filter("node <> component").distinct())
    steps = cycle((_small_star, _large_star))
    unchanged_steps = 0
    while links.n_rows and unchanged_steps < 2:
        links, previous_links = (
            materialize(next(steps)(links), n_moved=F.count_if("moved")),
            links,
        )
        release_materialized(previous_links.table)
        unchanged_steps = 0 if links.totals["n_moved"] else unchanged_steps + 1
    return replace(links, table=links.table.select("node", "component"))
