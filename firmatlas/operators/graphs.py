"""Connected components and PageRank. Progress is stored as it is made, so a lost executor costs little."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.measures import total
from firmatlas.operators.skew import GroupAggregates, aggregate_groups
from firmatlas.workspace import materialize, observed

ITERATIONS_PER_JOB = 6


def _materialize_distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    undirected = edges.filter("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    counted, seen = observed(undirected.distinct(), edges=F.count("*"))
    return materialize(counted, "edges"), seen.get["edges"]


def _choose_leaders(edges: DataFrame, seed: int) -> GroupAggregates:
    """Each node's ``leader``: of itself and its neighbours, the one with the lowest hash."""
    lower_end = F.least(
        *(
            F.struct(F.xxhash64(end, F.lit(seed)).alias("hash"), F.col(end).alias("id"))
            for end in "ab"
        )
    )
    ends = edges.select(
        lower_end.alias("lower_end"), F.explode(F.array("a", "b")).alias("node")
    )
    return aggregate_groups(ends, "node", F.min("lower_end")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: GroupAggregates) -> DataFrame:
    """The edges between leaders. Both original ends stay until the last join, as they salt a hub's edges."""
    for end in "ab":
        found = leaders.attach(edges.withColumn("node", F.col(end)))
        edges = found.drop("node").withColumnRenamed("leader", f"{end}_leader")
    return edges.select(F.col("a_leader").alias("a"), F.col("b_leader").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that an edge ``(a, b)`` joins to another with a ``component``, one of its members.

    This is randomised contraction (Bögeholz, Brand and Todor, 2020). Every pass merges nodes into their
    leaders, which shrinks the graph by a constant factor on average, even along chains. The passes are
    therefore logarithmic in number, and together cost a small multiple of the first.
    """
    passes: list[GroupAggregates] = []
    edges, remaining = _materialize_distinct_edges(edges)
    while remaining:
        passes.append(_choose_leaders(edges, seed=len(passes)))
        edges, remaining = _materialize_distinct_edges(
            _contract_edges(edges, passes[-1])
        )

    labels = edges.toDF("node", "component").limit(0)
    for leaders in reversed(passes):
        followers = leaders.table.select(
            F.col("node").alias("follower"), F.col("leader").alias("node")
        )
        labelled = leaders.attach(followers, "left", lookup=labels)
        labels = labelled.select(
            F.col("follower").alias("node"),
            F.coalesce("component", "node").alias("component"),
        )
    return labels


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """``links_in``, ``links_out`` and the PageRank ``score`` of every ``node`` of the links ``(source, target)``.

    Parallel links count each. Every step sets a node's score to 1 plus what it receives. What nodes
    without links would spread over all nodes changes only the scale of the result, so it is left out
    and the scores are normalised at the end. A step then needs no total, and several run as one job.
    """
    weighted = materialize(
        links.groupBy("source", "target").agg(F.count("*").alias("weight")), "links"
    )
    nodes = aggregate_groups(
        weighted.unpivot("weight", ["source", "target"], "end", "node"),
        "node",
        total("weight", where=F.col("end") == "target").alias("links_in"),
        total("weight", where=F.col("end") == "source").alias("links_out"),
    )
    share = (damping * F.col("weight") / F.col("links_out")).alias("share")
    shares = nodes.attach(weighted.withColumnRenamed("source", "node")).select(
        "node", "target", share
    )
    # A link to itself that carries nothing keeps a node without incoming links in the result.
    shares = materialize(
        shares.union(nodes.table.select("node", "node", F.lit(0.0))), "shares"
    )

    scores = nodes.table.select("node", F.lit(1.0).alias("score"))
    mass = nodes.count
    growth = nodes.count
    # Scores only grow, by at most ``damping`` times as much as in the step before, which bounds what is to come.
    while growth * damping / (1 - damping) > tolerance * mass:
        for _ in range(ITERATIONS_PER_JOB):
            received = nodes.attach(shares, lookup=scores).groupBy(
                F.col("target").alias("node")
            )
            scores = received.agg(
                (1 + F.sum(F.col("score") * F.col("share"))).alias("score")
            )
        scores, seen = observed(scores, mass=F.sum("score"))
        scores = materialize(scores, "scores")
        growth = seen.get["mass"] - mass
        mass = seen.get["mass"]
    return nodes.table.join(scores, "node").withColumn(
        "score", F.try_divide("score", F.lit(mass))
    )
