"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.llm.frames import written


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every id that occurs in ``links`` (columns a, b), linked to another.

    ``links`` is read several times: pass a table, not a long computation.

    Returns ``id`` and ``component``, the smallest id that can be reached.

    Each round merges every id into the first of its neighbourhood and keeps
    only links between what is left.  The first, third, ... round goes by the
    ids, which folds stars around a smallest id at once; the others draw a
    random order, which also shrinks long chains by a constant share.
    Ids with many links are reduced before the shuffle (``min``) and joined,
    never gathered.
    """
    edges = links.where("a <> b").select("a", "b")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        def drawn(column: str, salt: int = len(rounds)) -> Column:
            draw = F.xxhash64(F.col(column), F.lit(salt)) if salt % 2 else F.lit(0).cast("long")
            return F.struct(draw.alias("draw"), F.col(column).alias("id"))

        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = written(
            ends.groupBy("a").agg(F.min(drawn("b")).alias("best"))
            .select(F.col("a").alias("id"), F.least("best", drawn("a")).getField("id").alias("into")),
            "merged")
        rounds.append(merged)
        edges = written(
            edges.join(merged.select(F.col("id").alias("a"), F.col("into").alias("to_a")), "a")
            .join(merged.select(F.col("id").alias("b"), F.col("into").alias("to_b")), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
            "links")
    if not rounds:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    labels = rounds[0].withColumnRenamed("into", "label")
    for merged in rounds[1:]:
        labels = labels.join(merged.withColumnRenamed("id", "label"), "label", "left").select(
            "id", F.coalesce("into", "label").alias("label"))
    smallest = labels.groupBy("label").agg(F.min("id").alias("component"))
    return written(labels.join(smallest, "label").select("id", "component"), "components")
