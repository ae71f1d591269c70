"""Suggested repairs of ids that a dimension table doesn't hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every text that is left of an id when up to two of its characters are deleted.
_SHORTENED = """array_distinct(if(length(id) = 0, array(id), concat(array(id),
    transform(sequence(1, length(id)), i -> concat(left(id, i - 1), substring(id, i + 1))),
    flatten(transform(sequence(1, length(id)), i ->
      transform(filter(sequence(1, length(id)), j -> j > i), j ->
        concat(left(id, i - 1), substring(id, i + 1, j - i - 1), substring(id, j + 1))))))))"""
EDITS = 2


def suggest_repairs(known: DataFrame, tables: list[DataFrame], key: str = "account_id") -> DataFrame:
    """For each value of ``key`` in ``tables`` that ``known`` lacks, the known one it was most likely meant to be.

    Two ids within two edits have a text in common when up to two characters are deleted
    from each.  So the candidates come from an equality join of these texts, and only
    they are compared in full.  Ids much longer than any known one are left out of it.

    Returns ``unknown_<key>``, ``rows_affected``, ``edits`` (null if more than two are needed) and
    ``suggested_<key>``, null if there is none or more than one at that distance.
    """
    ids = known.where(F.col(key).isNotNull()).select(F.col(key).alias("id")).distinct()
    counts = reduce(DataFrame.unionByName, (t.groupBy(key).agg(F.count("*").alias("n")) for t in tables))
    unknown = (counts.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.sum("n").alias("rows_affected"))
               .join(ids, "id", "left_anti"))
    longest = ids.agg(F.max(F.length("id")).alias("longest"))
    short = unknown.crossJoin(F.broadcast(longest)).where(F.length("id") <= F.col("longest") + EDITS)  # one row
    part = F.explode(F.expr(_SHORTENED)).alias("part")
    # Each known id has dozens of texts, so they are merged by shuffle: the size of the ids' table doesn't tell theirs.
    texts = ids.select(F.col("id").alias("found"), part).hint("merge")
    pairs = (short.select(F.col("id").alias("unknown"), part).join(texts, "part")
             .select("unknown", "found").distinct()
             .withColumn("edits", F.levenshtein("unknown", "found", EDITS)).where("edits >= 0"))
    nearest = (pairs.groupBy("unknown", "edits").agg(F.count("*").alias("n"), F.min("found").alias("found"))
               .groupBy("unknown").agg(F.min(F.struct("edits", "n", "found")).alias("best")))
    return unknown.join(nearest, unknown.id == nearest.unknown, "left").select(
        F.col("id").alias(f"unknown_{key}"), "rows_affected", F.col("best.edits").alias("edits"),
        F.when(F.col("best.n") == 1, F.col("best.found")).alias(f"suggested_{key}"))
