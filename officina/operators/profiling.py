"""Column profiles and correlations, each computed in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: its Spark type name, the row count and the null (or NaN) count."""
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        missing = F.col(c).isNull()
        if isinstance(types[c], (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"_null_{i}"))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.lit(types[c].simpleString()).alias("dtype"),
                     F.col("_rows").alias("n_rows"),
                     F.col(f"_null_{i}").alias("n_null"))
            for i, c in enumerate(columns)]
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, diagonal included.

    Each pair uses the rows where both values are present: the ``regr_*`` aggregates
    skip rows with a null in either argument and are numerically stable. A zero
    variance or fewer than two rows gives null instead of an error. The matrix is
    symmetric.

    One aggregate for all pairs is too large for generated code, and a row per pair is
    many rows. So a row is repeated once per distance between two columns in the list,
    counted around its end, and each copy serves the pairs at that distance.
    """
    cols, k = list(columns), len(columns)
    value = [F.col(c).cast("double") for c in cols]
    copies = F.array(*[F.struct(F.lit(apart).alias("apart"),
                                *[value[i].alias(f"x{i}") for i in range(k)],
                                *[value[(i + apart) % k].alias(f"y{i}") for i in range(k)])
                       for apart in range(k // 2 + 1)])
    stats = {"sxy": F.regr_sxy, "sxx": F.regr_sxx, "syy": F.regr_syy, "n": F.regr_count}
    sums = df.select(F.inline(copies)).groupBy("apart").agg(*[
        F.struct(F.lit(i).alias("i"), *[f(f"y{i}", f"x{i}").alias(name) for name, f in stats.items()])
        .alias(f"pair{i}") for i in range(k)])
    pairs = sums.select("apart", F.inline(F.array(*[f"pair{i}" for i in range(k)])))
    # Half way around, the second half of the list meets the first again.
    pairs = pairs.where((2 * F.col("apart") < k) | (2 * F.col("i") < k))
    names = F.array(*map(F.lit, cols))
    pairs = pairs.withColumns({"x": names[F.col("i")], "y": names[(F.col("i") + F.col("apart")) % k]})
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = (F.when(defined & (F.col("apart") == 0), F.lit(1.0))
         .when(defined, F.least(F.lit(1.0), F.greatest(
             F.lit(-1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))))
    both = F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))
    out = pairs.select(F.explode(F.array_distinct(both)).alias("_xy"), r.alias("r"))
    return out.select("_xy.x", "_xy.y", "r")
