"""Exact distributions of model features, for logs and single groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connlens.session import reliable_checkpoint


def value_counts(df: DataFrame, columns: Sequence[str], count: str = "n") -> DataFrame:
    """``(feature, value, n)``: how many rows have each value of each column, NULL included.

    Rows are counted by their whole vector first, so each distinct one is unfolded once.
    """
    doubles = [F.col(c).cast("double").alias(c) for c in columns]
    vectors = df.select(*doubles).groupBy(*columns).agg(F.count("*").alias("_n"))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns])
    return vectors.select("_n", F.inline(pairs)).groupBy("feature", "value").agg(F.sum("_n").alias(count))


def running_totals(rows: DataFrame, group: str, order: str, sums: Sequence[str]) -> DataFrame:
    """Add ``<sum>_upto`` and ``<sum>_all`` per group: the total up to each row in ``order``, and that of all rows.

    ``order`` must be unique within a group.  A group may be spread over many tasks: rows are
    sorted into ranges, each range is summed, and each adds the sums of the ranges before it.
    """
    ranged = reliable_checkpoint(rows.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()))
    by_range = ranged.groupBy("_range", group).agg(*[F.sum(s).alias(s) for s in sums])
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_range.select(
        "_range",
        group,
        *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"_{s}_before") for s in sums],
        *[F.sum(s).over(whole).alias(f"{s}_all") for s in sums],
    )
    within = Window.partitionBy("_range", group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = {f"{s}_upto": F.sum(s).over(within) + F.col(f"_{s}_before") for s in sums}
    return ranged.join(offsets, ["_range", group]).withColumns(upto).drop("_range", *[f"_{s}_before" for s in sums])


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """The exact median of each column without NULLs; None for a column that has only those."""
    known = value_counts(df, columns).where("value IS NOT NULL")
    totals = running_totals(known, "feature", "value", ["n"])

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("n_upto") >= rank, F.col("value")))

    middle = (value_at(F.floor((F.col("n_all") + 1) / 2)) + value_at(F.floor(F.col("n_all") / 2) + 1)) / 2
    found = {r.feature: r.median for r in totals.groupBy("feature").agg(middle.alias("median")).collect()}
    return {c: found.get(c) for c in columns}


def feature_drift(fitted: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How far the features of new rows are from those that a model was fitted on; one row per feature.

    ``distance`` is the largest difference between the two sides' shares of values up to any
    number (the Kolmogorov-Smirnov distance): 0 for equal distributions, 1 for separate ones.
    It is NULL if a side has no value.  ``fitted_nulls`` and ``new_nulls`` are the shares of
    rows without a value, NULL for a side without rows.
    """
    sides = ["fitted", "new"]
    counts = value_counts(fitted, columns, "fitted").unionByName(value_counts(new, columns, "new"), allowMissingColumns=True)
    counts = reliable_checkpoint(counts.groupBy("feature", "value").agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in sides]))
    missing = [
        F.try_divide(F.sum(F.when(F.col("value").isNull(), F.col(s)).otherwise(0)), F.sum(s)).alias(f"{s}_nulls") for s in sides
    ]
    totals = running_totals(counts.where("value IS NOT NULL"), "feature", "value", sides)
    shares = [F.try_divide(f"{s}_upto", f"{s}_all") for s in sides]
    distance = totals.groupBy("feature").agg(F.max(F.abs(shares[0] - shares[1])).alias("distance"))
    features = fitted.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return features.join(counts.groupBy("feature").agg(*missing), "feature", "left").join(distance, "feature", "left")
