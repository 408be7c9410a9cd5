"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.core import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: ``node``, ``component``.

    ``links`` has two columns of node ids, in any order and with repeats; rows
    with a null id are ignored. Every round links each node's larger neighbours to
    its smallest one, then its smaller neighbours likewise, until only stars are
    left. A node's links are never brought together: both steps are a minimum per
    node and a join.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a.isNotNull() & b.isNotNull() & (a != b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    state = None
    while state != (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) and state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = smaller.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
