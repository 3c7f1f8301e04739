"""Clusters of equivalent name spellings, linked transitively.

Spellings are normalised (case, blanks, a leading ``U of``).  Two spellings
are linked when their bases agree, the base being the normalised name
without a trailing `` (ABBR)``, or when one is the abbreviation that exactly
one base carries (abbreviations shared by several bases link nothing).
Clusters are the connected components of these links, found by contracting
the graph of bases until no edge is left; each round's tables are
checkpointed to cut their lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerstats.functions.text import WHITE_SPACE, trim_white_space

_SUFFIX = r"(?s)^(.*) \((.*)\)$"


def normalise_name(col: Column) -> Column:
    """Lower-case, trim, collapse white-space runs to one space, ``u of `` -> ``university of ``."""
    text = F.regexp_replace(trim_white_space(F.lower(col)), WHITE_SPACE + "+", " ")
    return F.regexp_replace(text, r"^u of ", "university of ")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(v, label)``: the least vertex id reachable from each vertex.

    ``vertices`` has column ``v``; ``edges`` has ``src`` and ``dst`` and is
    treated as undirected.  Each round contracts the graph: every vertex moves
    to the member of its closed neighbourhood that comes first in an order
    drawn anew for the round, edges follow, and edges inside a vertex vanish.
    A constant share of the vertices disappears per round, so a chain of any
    length ends after a number of rounds logarithmic in its length.
    """
    roots = vertices.select("v", F.col("v").alias("root")).distinct()
    live = edges.select("src", "dst").filter("src <> dst").distinct().checkpoint()
    turn = 0
    while not live.isEmpty():
        both = live.unionByName(live.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        place = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("h"), F.col(c).alias("to"))
        moves = (
            both.groupBy("src")
            .agg(F.min(place("dst")).alias("best"))
            .select(F.col("src").alias("old"), F.least("best", place("src"))["to"].alias("new"))
            .checkpoint()
        )
        roots = (
            roots.join(moves, F.col("root") == F.col("old"), "left")
            .select("v", F.coalesce("new", "root").alias("root"))
            .checkpoint()
        )
        live = (
            live.join(moves, F.col("src") == F.col("old"))
            .select(F.col("new").alias("src"), "dst")
            .join(moves, F.col("dst") == F.col("old"))
            .select("src", F.col("new").alias("dst"))
            .filter("src <> dst")
            .distinct()
            .checkpoint()
        )
        turn += 1
    least = roots.groupBy("root").agg(F.min("v").alias("label"))
    return roots.join(least, "root").select("v", "label")


def name_clusters(df: DataFrame, column: str) -> DataFrame:
    """``(university, cluster, n_rows)`` for every distinct non-null spelling in ``column``.

    ``cluster`` is the member with the most rows, ties to the smallest text.
    """
    names = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("name")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows")
    )
    norm = normalise_name(F.col("name"))
    nodes = names.withColumn("norm", norm).select(
        "name",
        "n_rows",
        "norm",
        F.when(F.col("norm").rlike(_SUFFIX), F.regexp_extract("norm", _SUFFIX, 1)).otherwise(F.col("norm")).alias("base"),
        F.when(F.col("norm").rlike(_SUFFIX), F.regexp_extract("norm", _SUFFIX, 2)).alias("abbr"),
    ).checkpoint()
    owners = (
        nodes.filter(F.col("abbr").isNotNull())
        .groupBy("abbr")
        .agg(F.count_distinct("base").alias("n_bases"), F.min("base").alias("owner"))
        .filter(F.col("n_bases") == 1)
    )
    edges = owners.join(nodes.select(F.col("norm").alias("abbr"), F.col("base").alias("dst")), "abbr").select(
        F.col("owner").alias("src"), "dst"
    ).filter(F.col("src") != F.col("dst"))
    components = connected_components(nodes.select(F.col("base").alias("v")), edges)
    members = nodes.join(components.withColumnRenamed("v", "base"), "base")
    leaders = members.groupBy("label").agg(
        F.min(F.struct((-F.col("n_rows")).alias("neg_rows"), F.col("name").alias("name"))).alias("lead")
    ).select("label", F.col("lead.name").alias("cluster"))
    return members.join(leaders, "label").select(F.col("name").alias("university"), "cluster", "n_rows")
