"""Graph algorithms made of aggregates and splittable joins, so that no node has to fit a task.

A membership table (member, group) with distinct rows is a graph with two kinds of node. The
algorithms on it go through the groups and never pair up a group's members. They read the table
repeatedly, so it should be a stored one.
"""

from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, expr, lit, try_divide

from filmstrata.functions.aggregates import row_count
from filmstrata.operators.joins import left_enrich, splittable_join
from filmstrata.operators.schema import union_by_name
from filmstrata.scratch import AppendScratchTable, OverwriteScratchTable

TAIL_ROWS = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the smallest node that they are connected to: (node, component).

    `edges` has two columns of one type. A node that is its own label has no row. The large-star
    and small-star steps of Kiveris et al. (2014) rewire the edges until every component is a star
    around its smallest node; a chain of n nodes takes in the order of log n iterations.
    """
    ordered = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS lower"
    )
    slate = OverwriteScratchTable(edges.sparkSession)
    links, changes = slate.rewrite(
        ordered.filter("node > lower").distinct(), F.count("node")
    )
    while changes:
        links, changes = slate.rewrite(
            _small_star(_large_star(links)), count_if("moved")
        )
    return links.selectExpr("node", "lower AS component")


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(expr("min(lower) AS lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Move the lower end of each link on to that end's own lowest neighbour."""
    onward = _min_neighbours(links).withColumnRenamed("node", "lower")
    return left_enrich(links, onward, ["lower"]).selectExpr(
        "node", "coalesce(lowest, lower) AS lower", "lowest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's link to its lowest neighbour, and link its other neighbours there too."""
    rewired = left_enrich(links, _min_neighbours(links), ["node"]).selectExpr(
        "if(lower = lowest, node, lower) AS node",
        "lowest AS lower",
        "moved OR lower <> lowest AS moved",
    )
    return rewired.groupBy("node", "lower").agg(expr("bool_or(moved) AS moved"))


def membership_pagerank(
    memberships: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """PageRank over members and groups, from a uniform start: (member, degree, score).

    Members get their scores from groups alone and groups from members alone. So each iteration
    computes only the side that the members' final scores depend on, which halves the work.
    """
    sides = ("member", "group")
    nodes = memberships.agg(count_distinct("member") + count_distinct("group")).scalar()
    degree = row_count("degree")
    new_score = (F.sum(expr("score / degree")) * damping + (1 - damping)).alias("score")

    # Scores are kept multiplied by the number of nodes until the end.
    scores = memberships.groupBy(sides[iterations % 2]).agg(
        degree, lit(1.0).alias("score")
    )
    for remaining in reversed(range(iterations)):
        senders = sides[(remaining + 1) % 2]
        receivers = sides[remaining % 2]
        flows = splittable_join(memberships, scores, [senders])
        scores = flows.groupBy(receivers).agg(degree, new_score)
    return scores.withColumn("score", try_divide("score", nodes))


def membership_distances(
    memberships: DataFrame, origins: DataFrame, tail_rows: int = TAIL_ROWS
) -> DataFrame:
    """Each member's least number of shared groups away from any of `origins`: (member, distance).

    A breadth-first search that goes on until it reaches nobody new. The rest get null. After 4, 8,
    16 and so on steps, the rows of the settled members are dropped from the table that it scans.
    What a network has left by then is long thin chains, which would cost a job for every step. So
    once no more than `tail_rows` remain, one task walks them to their ends.
    """
    start = origins.select("member").distinct().withColumn("distance", lit(0))
    levels = AppendScratchTable(memberships.sparkSession, start.schema)
    slate = OverwriteScratchTable(memberships.sparkSession)
    frontier, size = levels.add(start)
    edges, previous = memberships, frontier
    for distance in count(1):
        if not size:
            break
        reached = _neighbours(edges, _neighbours(edges, frontier, "member"), "group")
        # A step can only lead back into the last two levels.
        new = reached.join(previous.union(frontier), "member", "left_anti")
        previous = frontier
        frontier, size = levels.add(new.withColumn("distance", lit(distance)))
        if size and distance >= 4 and distance.bit_count() == 1:
            settled = levels.read().filter(f"distance < {distance}")
            unsettled = splittable_join(edges, settled, ["member"], "left_anti")
            edges, rows = slate.rewrite(unsettled, F.count("member"))
            if rows <= tail_rows:
                levels.add(_finish_bfs_in_single_task(edges, frontier))
                break
    everyone = union_by_name([memberships.select("member"), levels.read()])
    return everyone.groupBy("member").agg(F.min("distance").alias("distance"))


def _neighbours(memberships: DataFrame, nodes: DataFrame, side: str) -> DataFrame:
    other = "group" if side == "member" else "member"
    return (
        splittable_join(memberships, nodes, [side], "left_semi")
        .select(other)
        .distinct()
    )


def _finish_bfs_in_single_task(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    def walk(rows: pa.Table) -> pa.Table:
        groups = defaultdict(list)
        members = defaultdict(list)
        distances = {}
        for row in rows.to_pylist():
            groups[row["member"]].append(row["group"])
            members[row["group"]].append(row["member"])
            if row["distance"] is not None:
                distances[row["member"]] = row["distance"]
        queue = list(distances)
        for member in queue:
            for other in (
                other for group in groups[member] for other in members.pop(group, ())
            ):
                if other not in distances:
                    distances[other] = distances[member] + 1
                    queue.append(other)
        schema = rows.select(["member", "distance"]).schema
        return pa.table([queue, list(distances.values())], schema=schema)

    return (
        edges.join(frontier, "member", "left")
        .groupBy()
        .applyInArrow(walk, frontier.schema)
    )
