"""Global positions and running totals without a single-partition window.

A window ordered over the whole input runs in one task, and the inputs here
(products, patients, distinct values) grow with the data. Instead the input is
range-partitioned on the full sort key, so every partition holds one contiguous
slice of the order and ties of a leading key are split by the following keys.
The slices are written once as a table in the checkpoint folder, which fixes the
partition assignment for the rest of the job, cuts lineage and survives lost
executors.
Each slice then gets a windowed running total, and the totals of all earlier
slices (one row per slice, broadcast) are added as an offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

BUCKET = "_slice"


def _n_slices(df: DataFrame, slices: int | None) -> int:
    if slices:
        return int(slices)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_totals(df: DataFrame, order_by: Sequence[Column | str],
                   measures: Sequence[str] = (), slices: int | None = None,
                   position_col: str = "position") -> DataFrame:
    """Add the 1-based ``position`` in the given order and inclusive running sums.

    For every name ``m`` in ``measures`` the column ``cum_m`` holds the sum of
    ``m`` over all rows up to and including this one and ``total_m`` the sum over
    all rows; ``n_total`` is the number of rows. ``order_by`` should be a
    total order (unique keys); rows with equal keys get consecutive positions in
    an unspecified order. ``slices`` defaults to ``spark.sql.shuffle.partitions``;
    the broadcast offset table has one row per slice.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = _n_slices(df, slices)
    ranged = materialize(df.repartitionByRange(n, *order)
                         .withColumn(BUCKET, F.spark_partition_id()), "ranked_slices")

    totals = ranged.groupBy(BUCKET).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(m).alias(f"_s_{m}") for m in measures])
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding,
                                               Window.unboundedFollowing)
    offsets = totals.select(
        BUCKET,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.sum("_n").over(whole).alias("n_total"),
        *[F.sum(f"_s_{m}").over(before).alias(f"_s_before_{m}") for m in measures],
        *[F.sum(f"_s_{m}").over(whole).alias(f"total_{m}") for m in measures])

    in_slice = Window.partitionBy(BUCKET).orderBy(*order)
    upto = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), BUCKET)
    out = out.withColumn(position_col, F.col("_n_before") + F.row_number().over(in_slice))
    for m in measures:
        running = F.sum(m).over(upto)
        out = out.withColumn(
            f"cum_{m}",
            F.when(F.col(f"_s_before_{m}").isNull(), running)
            .otherwise(F.col(f"_s_before_{m}") + running))
    return out.drop(BUCKET, "_n_before", *[f"_s_before_{m}" for m in measures])


def pareto_curve(totals: DataFrame, key: str, measure: str = "ca",
                 slices: int | None = None) -> DataFrame:
    """Rank keys by ``measure`` descending (ties by key) with the cumulative share.

    ``cum_share`` is the running sum up to the row over the grand total, so the
    last row has 1.0. ``totals`` holds one row per key.
    """
    base = totals.where(F.col(key).isNotNull()).select(
        key, F.col(measure).cast("decimal(38,2)").alias("_m"))
    ranked = running_totals(base, [F.col("_m").desc(), F.col(key).asc()], ["_m"],
                            slices=slices, position_col="rang")
    return ranked.select(
        key, F.col("_m").cast("double").alias(measure), F.col("rang").cast("bigint"),
        F.try_divide(F.col("cum__m").cast("double"),
                     F.col("total__m").cast("double")).alias("cum_share"))


def gini(values: DataFrame, value_col: str, slices: int | None = None) -> DataFrame:
    """Gini coefficient ``sum((2i - n - 1) x_i) / (n sum x)`` over ascending ``x``.

    Equal values are collapsed first, so a value shared by many keys is one row:
    a value ``x`` held by ``c`` keys with ``b`` keys below it contributes
    ``x c (2b + c - n)``. Returns one row ``(gini, n)``; gini is null when the
    sum is 0.
    """
    ties = (values.where(F.col(value_col).isNotNull())
            .groupBy(F.col(value_col).alias("_x"))
            .agg(F.count(F.lit(1)).alias("_c")))
    ranked = running_totals(ties, ["_x"], ["_c"], slices=slices)
    below = F.col("cum__c") - F.col("_c")
    x = F.col("_x").cast("double")
    n = F.col("total__c").cast("double")
    contribution = x * F.col("_c") * (F.lit(2.0) * below + F.col("_c") - n)
    agg = ranked.agg(F.sum(contribution).alias("_num"),
                     F.sum(x * F.col("_c")).alias("_sum"),
                     F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("n"))
    return agg.select(
        F.try_divide(F.col("_num"), F.col("n").cast("double") * F.col("_sum")).alias("gini"),
        "n")
