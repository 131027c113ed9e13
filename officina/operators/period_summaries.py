"""Monthly summaries of the sales that answer questions about any run of months.

A month's summary holds exact sums, a theta sketch of its patients and, for prices and stocks,
about two hundred values with the number of lines each stands for. All of them can be
joined, so a run of months is answered from its summaries, and further sales only
add summaries: a month may have several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quantiles import ranked_counts, value_counts

# Slices of equal size that a month's values are cut into. A quartile is off by one slice at most.
SLICES = 200
# Distinct counts have a standard error of 0.8 %; up to 16,384 they are exact.
SKETCH_SIZE = 14
MEASURES = {"prix_vente": "prix", "stock": "stocks"}


def _slices(lines: DataFrame) -> DataFrame:
    """``mois`` and per measure a list of values with the number of lines each stands for.

    A slice is told by its largest value. More than a slice's share of lines only fall into one
    if they have that very value.
    """
    ranked = ranked_counts(value_counts(lines, list(MEASURES), ["mois"]), ["mois", "column_name"])
    sizes = ranked.groupBy("mois", "column_name").agg(
        F.min("_before_global").alias("_start"), F.sum("c").alias("_n"))
    place = F.floor((F.col("_before_global") - F.col("_start")) * SLICES / F.col("_n"))
    cut = ranked.join(sizes, ["mois", "column_name"]).groupBy("mois", "column_name", place.alias("_slice")).agg(
        F.max("value").alias("value"), F.sum("c").alias("c"))
    of = lambda measure: F.collect_list(F.when(F.col("column_name") == measure, F.struct("value", "c")))
    return cut.groupBy("mois").agg(*[of(measure).alias(name) for measure, name in MEASURES.items()])


def summarise_sales(lines: DataFrame) -> DataFrame:
    """One summary per month of ``date_vente, id_patient, prix_vente, stock``; undated lines drop out."""
    lines = lines.where(F.col("date_vente").isNotNull()).select(
        F.trunc("date_vente", "month").alias("mois"), "id_patient", "prix_vente", "stock")
    totals = lines.groupBy("mois").agg(
        F.count(F.lit(1)).alias("nb_ventes"), F.sum("prix_vente").alias("ca"),
        F.theta_sketch_agg("id_patient", SKETCH_SIZE).alias("patients"))
    return totals.join(_slices(lines), "mois", "left")


def add_sales(lines: DataFrame, summaries: str) -> None:
    """Add the summaries of further sales to the table at ``summaries``, without reading what it holds."""
    summarise_sales(lines).write.mode("append").parquet(summaries)


def _quantile(values: Column, share: float) -> Column:
    """The first of the sorted values up to which at least ``share`` of the lines lie."""
    lines = F.reduce(values, F.lit(0).cast("bigint"), lambda n, v: n + v.c)
    start = F.struct((-share * lines).alias("ahead"), F.lit(None).cast("double").alias("value"))
    return F.reduce(values, start, lambda seen, v: F.struct(
        (seen.ahead + v.c).alias("ahead"), F.when(seen.ahead < 0, v.value).otherwise(seen.value).alias("value")),
        lambda seen: seen.value)


def sales_of_periods(summaries: DataFrame) -> DataFrame:
    """Revenue, patients and quartiles of every run of months that begins and ends with sales."""
    # One row that lists the months, which are few however many sales there are.
    months = summaries.agg(F.array_sort(F.collect_set("mois")).alias("all"))
    runs = (months.select("all", F.explode("all").alias("debut"))
            .select("all", "debut", F.explode(F.filter("all", lambda m: m >= F.col("debut"))).alias("fin"))
            .select("debut", "fin", F.explode(F.filter(
                "all", lambda m: m.between(F.col("debut"), F.col("fin")))).alias("mois")))
    joined = runs.join(summaries, "mois").groupBy("debut", "fin").agg(
        F.sum("nb_ventes").alias("nb_ventes"), F.coalesce(F.sum("ca").cast("double"), F.lit(0.0)).alias("ca"),
        F.theta_sketch_estimate(F.theta_union_agg("patients", SKETCH_SIZE)).alias("nb_patients"),
        *[F.array_sort(F.flatten(F.collect_list(name))).alias(name) for name in MEASURES.values()])
    return joined.select(
        "debut", "fin", "nb_ventes", "ca", "nb_patients", _quantile(F.col("prix"), 0.25).alias("prix_q1"),
        _quantile(F.col("prix"), 0.5).alias("prix_median"), _quantile(F.col("prix"), 0.75).alias("prix_q3"),
        _quantile(F.col("stocks"), 0.25).alias("stock_q1"))
