"""Monthly summaries of the deliveries that tell whom each wholesaler reached in any run of months.

A summary holds the boxes a wholesaler delivered in a month and the pharmacies it delivered to.
Unlike distinct counts, such sets can be joined over months and compared between wholesalers. Runs
of months are answered from the summaries alone, and further deliveries only add summaries: a
wholesaler may have several for a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A summary covers pharmacies whose ids fall into one range of this length, so that its set stays
# small. Networks with smaller ids have one row per wholesaler and month.
ID_RANGE = 65_536


def summarise_deliveries(deliveries: DataFrame) -> DataFrame:
    """Summaries of ``id_grossiste, id_pharmacie, date_livraison, quantite_livree``; undated
    deliveries drop out, and repeated ones count in ``livre`` only."""
    return deliveries.where(F.col("date_livraison").isNotNull()).groupBy(
        "id_grossiste", F.trunc("date_livraison", "month").alias("mois"),
        F.floor(F.col("id_pharmacie") / ID_RANGE).alias("tranche")).agg(
        F.sum("quantite_livree").alias("livre"), F.collect_set("id_pharmacie").alias("pharmacies"))


def add_deliveries(deliveries: DataFrame, summaries: str) -> None:
    """Add the summaries of further deliveries to the table at ``summaries``, without reading it."""
    summarise_deliveries(deliveries).write.mode("append").parquet(summaries)


def _first_contacts(summaries: DataFrame, months: Column) -> DataFrame:
    """For each first month of a run: when each wholesaler first delivers to each pharmacy from
    then on (``seul``), and from when on another one has done so as well (``partage``)."""
    contacts = summaries.select("id_grossiste", "mois", F.explode("pharmacies").alias("id_pharmacie")).distinct()
    before = F.lag("mois").over(Window.partitionBy("id_pharmacie", "id_grossiste").orderBy("mois"))
    # A delivery is the first one of all runs that begin after the delivery before it.
    starts = F.filter(months, lambda m: (m <= F.col("mois"))
                      & (F.col("avant").isNull() | (m > F.col("avant"))))
    firsts = contacts.withColumn("avant", before).select(
        "id_pharmacie", "id_grossiste", F.col("mois").alias("seul"), F.explode(starts).alias("debut"))
    order = Window.partitionBy("id_pharmacie", "debut").orderBy("seul", "id_grossiste")
    other = F.when(F.row_number().over(order) == 1, F.lead("seul").over(order)).otherwise(
        F.first("seul").over(order))
    return firsts.withColumn("autre", other).select(
        "id_grossiste", "debut", "seul",
        F.when(F.col("autre").isNotNull(), F.greatest("seul", "autre")).alias("partage"))


def reach_of_periods(summaries: DataFrame) -> DataFrame:
    """Boxes, pharmacies and shared pharmacies of each wholesaler in every run of months that
    begins and ends with a delivery of its own. All counts are exact.

    Work grows with pairs of wholesaler and pharmacy times months, not times runs: a pair is counted in
    the month in which it first appears, and the runs that end later add up those counts.
    """
    # Months with deliveries are few however many deliveries there are.
    months = F.lit([r.mois for r in summaries.select("mois").distinct().collect()]).cast("array<date>")
    step = lambda month, reached, shared: F.struct(
        F.col(month).alias("fin"), F.lit(reached).alias("atteinte"), F.lit(shared).alias("partagee"))
    contacts = _first_contacts(summaries, months).select("id_grossiste", "debut", F.inline(
        F.array(step("seul", 1, 0), step("partage", 0, 1)))).where("fin is not null")
    own = summaries.groupBy("id_grossiste", F.col("mois").alias("fin")).agg(F.sum("livre").alias("livre"))
    own = own.select("id_grossiste", "fin", "livre", F.lit(True).alias("a_livre"), F.explode(
        F.filter(months, lambda m: m <= F.col("fin"))).alias("debut"))
    steps = contacts.groupBy("id_grossiste", "debut", "fin").agg(
        F.sum("atteinte").alias("atteinte"), F.sum("partagee").alias("partagee")).unionByName(
        own, allowMissingColumns=True).groupBy("id_grossiste", "debut", "fin").agg(
        *[F.sum(c).alias(c) for c in ("livre", "atteinte", "partagee")], F.max("a_livre").alias("a_livre"))
    run = Window.partitionBy("id_grossiste", "debut").orderBy("fin")
    so_far = lambda column: F.coalesce(F.sum(column).over(run), F.lit(0)).cast("bigint")
    return steps.select(
        "id_grossiste", "debut", "fin", so_far("livre").alias("total_livre"),
        so_far("atteinte").alias("nb_pharmacies"), so_far("partagee").alias("nb_partagees"), "a_livre",
        F.first(F.col("a_livre") & (F.col("fin") == F.col("debut"))).over(run).alias("des_le_debut")).where(
        "a_livre and des_le_debut").drop("a_livre", "des_le_debut")
