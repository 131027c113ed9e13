"""Exact quantiles, summaries, box statistics, histograms and densities at scale.

Exact percentiles need the order of all values. Spark's ``percentile`` keeps
every distinct value of a group in one task's memory, which does not hold for
revenue or residuals at scale. Here values are first reduced to
``(group, value, count)`` rows with a distributed aggregate, the distinct values
get running counts from :func:`officina.operators.ranking.running_totals`, and
each wanted order statistic is picked with one more aggregate. Interpolation is
linear between the order statistics at ``floor((n-1)p)`` and ``ceil((n-1)p)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .ranking import running_totals


def value_counts(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = (),
                 name_col: str = "column_name", weight: str | None = None) -> DataFrame:
    """Long form ``(group..., column_name, value, c)`` of non-null values as doubles.

    A row counts once, or as often as its column ``weight`` tells. NaN values are left out like nulls. The unpivot plans as one ``Expand`` inside
    the scan's generated code, and the aggregate combines map-side, so the shuffle
    carries at most one row per distinct value per task.
    """
    group_cols = list(group_cols)
    kept = group_cols if weight is None else [*group_cols, weight]
    wide = df.select(*kept, *[F.col(c).cast("double").alias(c) for c in columns])
    stacked = wide.unpivot(kept, list(columns), name_col, "value").where(
        F.col("value").isNotNull() & ~F.isnan("value"))
    count = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return stacked.groupBy(*group_cols, name_col, "value").agg(count.alias("c"))


def _pick(rank: Column) -> Column:
    """The value whose run of equal values covers the 0-based ``rank``."""
    return F.max(F.when((F.col("_before") <= rank) & (rank < F.col("_before") + F.col("c")),
                        F.col("value")))


def quantiles_from_counts(counts: DataFrame, probs: dict[str, float],
                          keys: Sequence[str] = ("column_name",),
                          extra_stats: bool = False) -> DataFrame:
    """Exact, linearly interpolated quantiles per key from a value-count table.

    ``probs`` maps output names to probabilities. The result has one row per key
    with ``n`` and one column per probability; with ``extra_stats`` it also has
    ``mean``, ``std`` (sample), ``min`` and ``max``.
    """
    keys = list(keys)
    return _quantiles_from_ranked(ranked_counts(counts, keys), probs, keys, extra_stats)


def ranked_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The value-count table with ``_before_global``, the number of values ordered
    before each row (by key, then value), written once as a table.

    The per-key starts, their size check, the final pick and any later pass over
    the values (such as box whiskers) read this table instead of re-running the
    slice window or the scan behind ``counts``.
    """
    ranked = running_totals(counts, [*keys, "value"], ["c"])
    return materialize(ranked.select(*keys, "value", "c", (F.col("cum_c") - F.col("c"))
                                     .alias("_before_global")), "ranked_counts")


def _quantiles_from_ranked(ranked: DataFrame, probs: dict[str, float], keys: list[str],
                           extra_stats: bool) -> DataFrame:
    """:func:`quantiles_from_counts` over a table built by :func:`ranked_counts`."""
    starts = ranked.groupBy(*keys).agg(
        F.min("_before_global").alias("_start"), F.sum("c").alias("n"),
        F.try_divide(F.sum(F.col("value") * F.col("c")), F.sum("c").cast("double")).alias("mean"))
    local = (ranked.join(starts, keys)
             .withColumn("_before", F.col("_before_global") - F.col("_start")))
    h = {name: (F.col("n") - 1).cast("double") * F.lit(float(p)) for name, p in probs.items()}
    aggs = []
    for name in probs:
        aggs += [_pick(F.floor(h[name])).alias(f"_{name}_lo"),
                 _pick(F.ceil(h[name])).alias(f"_{name}_hi")]
    if extra_stats:
        dev = F.col("value") - F.col("mean")
        aggs += [F.sum(F.col("c") * dev * dev).alias("_ss"),
                 F.min("value").alias("min"), F.max("value").alias("max")]
    picked = local.groupBy(*keys, "n", "mean").agg(*aggs)
    out = [*keys, F.col("n").cast("bigint").alias("n")]
    if extra_stats:
        out += ["mean",
                F.when(F.col("n") >= 2,
                       F.sqrt(F.col("_ss") / (F.col("n") - 1).cast("double"))).alias("std"),
                "min", "max"]
    for name in probs:
        frac = h[name] - F.floor(h[name])
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append((lo + (hi - lo) * frac).alias(name))
    return picked.select(*out)


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column."""
    stats = quantiles_from_counts(value_counts(df, columns), QUARTILES, extra_stats=True)
    return stats.select("column_name", "n", "mean", "std", "min", "q1", "median", "q3", "max")


def box_stats_from_counts(counts: DataFrame, keys: Sequence[str] = ("column_name",)) -> DataFrame:
    """Quartiles, whiskers at the most extreme values within 1.5 IQR of the box,
    and the number of values beyond the whiskers, per key."""
    keys = list(keys)
    ranked = ranked_counts(counts, keys)
    q = _quantiles_from_ranked(ranked, QUARTILES, keys, extra_stats=False)
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*keys, "n", "q1", "median", "q3",
                      (F.col("q1") - F.lit(1.5) * iqr).alias("_lo_fence"),
                      (F.col("q3") + F.lit(1.5) * iqr).alias("_hi_fence"))
    v, c = F.col("value"), F.col("c")
    joined = ranked.join(fences, keys)
    return joined.groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lo_fence"), v)).alias("whisker_lo"),
        F.max(F.when(v <= F.col("_hi_fence"), v)).alias("whisker_hi"),
        F.coalesce(F.sum(F.when((v < F.col("_lo_fence")) | (v > F.col("_hi_fence")), c)),
                   F.lit(0)).cast("bigint").alias("n_outliers"))


def box_stats(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """:func:`box_stats_from_counts` over the non-null values of ``columns``."""
    keys = [*group_cols, "column_name"]
    return box_stats_from_counts(value_counts(df, columns, group_cols), keys)


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles with exact count, min and max, in one pass.

    ``percentile_approx`` keeps a fixed-size sketch per column, so memory does not
    grow with the data; with ``accuracy`` a the rank error is at most n / a.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        aggs += [F.count(x).alias(f"{c}__n"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max"),
                 F.percentile_approx(x, list(probs.values()), accuracy).alias(f"{c}__q")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.col(f"{c}__n").alias("n"), F.col(f"{c}__min").alias("min"),
                     *[F.col(f"{c}__q")[i].alias(name) for i, name in enumerate(probs)],
                     F.col(f"{c}__max").alias("max"))
            for c in columns]
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram of the non-null values of ``column``.

    Bins run from the minimum to the maximum (widened by 0.5 on each side when
    they are equal); bin ``k`` covers ``[lo + (k-1)w, lo + kw)`` and the last one
    is closed. Every bin is returned, empty ones with ``n = 0``. The rows are read
    once, into a table of distinct values with their counts; the range and the bins
    come from that table.
    """
    spark = df.sparkSession
    values = materialize(value_counts(df, [column]).select(F.col("value").alias("_v"), "c"),
                         "histogram_values")
    schema = "bin int, lo_edge double, hi_edge double, n bigint"
    lo0, hi0 = values.agg(F.min("_v"), F.max("_v")).first()
    if lo0 is None:
        return spark.createDataFrame([], schema)
    lo, hi = (lo0 - 0.5, hi0 + 0.5) if lo0 == hi0 else (lo0, hi0)
    width = (hi - lo) / bins
    v = F.col("_v")
    guess = (F.floor((v - F.lit(lo)) / F.lit(width)) + 1).cast("int")
    # Correct the estimate against the exact edges, as floating division may
    # land one bin off right at an edge.
    k = (F.when(v < F.lit(lo) + (guess - 1).cast("double") * F.lit(width), guess - 1)
         .when(v >= F.lit(lo) + guess.cast("double") * F.lit(width), guess + 1)
         .otherwise(guess))
    k = F.least(F.greatest(k, F.lit(1)), F.lit(bins))
    counts = values.groupBy(k.alias("bin")).agg(F.sum("c").alias("n"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = all_bins.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1).cast("double") * F.lit(width)).alias("lo_edge"),
        F.when(F.col("bin") == bins, F.lit(hi))
        .otherwise(F.lit(lo) + F.col("bin").cast("double") * F.lit(width)).alias("hi_edge"))
    return (edges.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lo_edge", "hi_edge",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def kernel_density(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced values from min to max.

    The bandwidth is Scott's rule ``h = s n^(-1/5)`` with ``s`` the sample
    deviation. Each value emits its contribution to every grid point, and the
    contributions are summed per point with a map-side combined aggregate, so no
    data is paired with a copy of the grid. Densities are null when ``h`` is 0.
    """
    x = F.col(column).cast("double")
    values = df.select(x.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    spark = df.sparkSession
    n, s, lo, hi = values.agg(F.count("_v"), F.stddev_samp("_v"), F.min("_v"),
                              F.max("_v")).first()
    if not n:
        return spark.createDataFrame([], "k int, x double, density double")
    h = s * n ** -0.2 if s is not None else None
    step = (hi - lo) / (points - 1)
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    all_points = spark.range(0, points).select(F.col("id").cast("int").alias("k"))
    grid_x = F.lit(lo) + F.col("k").cast("double") * F.lit(step)
    if not h:
        return all_points.select("k", grid_x.alias("x"), F.lit(None).cast("double").alias("density"))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    kernels = F.transform(grid, lambda k: F.lit(norm / h) * F.exp(
        F.lit(-0.5) * F.pow((F.lit(lo) + k.cast("double") * F.lit(step) - F.col("_v")) / F.lit(h), 2)))
    sums = (values.select(F.posexplode(kernels).alias("k", "_d"))
            .groupBy("k").agg(F.sum("_d").alias("_sum")))
    return (all_points.join(F.broadcast(sums), "k", "left")
            .select("k", grid_x.alias("x"), (F.col("_sum") / F.lit(float(n))).alias("density")))
