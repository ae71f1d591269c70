"""Monthly summaries of numeric columns, and how far their distributions moved."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.functions import month_start, to_double

# Size of a sketch, which puts its ranks within about 0.4 percent, and the number of
# quantiles taken from each sketch when two are compared.
SKETCH = 800
STEPS = 400


def column_summaries(columns: list[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """One row per column and month: rows, missing values and a mergeable quantile sketch.

    ``columns`` lists table name, table, column and the date that gives the month.  A new
    month needs only its own rows; months can be summarised apart and kept.
    """
    parts = [table.groupBy(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                           month_start(date).alias("month_start_date"))
             .agg(F.count("*").alias("row_count"), F.count(column).alias("present"),
                  F.kll_sketch_agg_double(to_double(column), F.lit(SKETCH)).alias("sketch"))
             for name, table, column, date in columns]
    return reduce(DataFrame.unionByName, parts)


def column_drift(summaries: DataFrame, limit: float = 0.1, least: int = 1000) -> DataFrame:
    """How far each column's distribution moved from the month before.

    ``shift`` is the largest difference between the two shares of values up to any threshold;
    thresholds are quantiles of both months.  Reads only the output of :func:`column_summaries`.
    """
    keys = ["table_name", "column_name", "month_start_date"]
    before = summaries.where("present > 0").select(*keys[:2], F.add_months("month_start_date", 1).alias(keys[2]),
                                                   F.col("present").alias("present_before"), F.col("sketch").alias("sketch_before"))
    both = summaries.join(before, keys, "left")
    comparable = (F.col("present") > 0) & F.col("sketch_before").isNotNull()
    shares = F.array(*(F.lit(k / STEPS) for k in range(1, STEPS + 1)))
    # A month's share of values up to x is the share of its quantiles up to x.
    up_to = "size(filter({0}, q -> q <= x))"
    compared = (both.where(comparable)
                .select(*keys, F.kll_sketch_get_quantile_double("sketch", shares).alias("now"),
                        F.kll_sketch_get_quantile_double("sketch_before", shares).alias("before"))
                .select(*keys, (F.expr(f"array_max(transform(array_union(now, before), x -> abs({up_to.format('now')} - {up_to.format('before')})))")
                                / STEPS).alias("shift")))
    enough = (F.col("present") >= least) & (F.col("present_before") >= least)
    return both.join(compared, keys, "left").select(
        *keys, "row_count", (1 - F.col("present") / F.col("row_count")).alias("null_share"), "shift",
        F.coalesce((F.col("shift") > limit) & enough, F.lit(False)).alias("drifted"))
