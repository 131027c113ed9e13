"""Monthly demand tables, the filters and splits that feed the forecasting models.

Demand is the number of boxes sold per group and month. The tier model groups
by pharmacy and the price tier keyed on the sale; the product model groups by
product and pharmacy. Months carry no year unless asked (``by_year``), as the
models learn a yearly seasonal pattern. Each table is one shuffle aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import quarter_of_month, season4
from ..session import materialize
from .ranking import running_totals

CATEGORY_KEYS = ("pharmacie", "categorie", "ville", "region")
CATEGORY_NUMERIC = ("mois", "trimestre", "stock_moyen", "marge_moyenne", "pfht_moyen")
YEARLY_NUMERIC = ("annee", *CATEGORY_NUMERIC)
CATEGORY_TEXT = ("pharmacie", "categorie", "ville", "region", "saison")

MIN_DEMAND = 5
LAST_TRAIN_MONTH = 9
# The seeded split counts groups in 2**16 ranges of hashes: a small table at any scale.
HASH_RANGE_BITS = 16


def mean_of(col: str) -> Column:
    """Mean over non-null values in double, computed as an exact decimal or integer
    sum over a count, so it does not depend on row order."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def category_monthly_demand(training: DataFrame, by_year: bool = False) -> DataFrame:
    """Boxes per (pharmacy, tier keyed on the sale, city, region, month).

    Adds trimestre and the four-season saison (or the year, with ``by_year``),
    and the line means of the pharmacy's stock and margin and the product price.
    Lines without a date are left out.
    """
    mois = F.month("date_vente")
    dated = training.where(F.col("date_vente").isNotNull())
    keys = [*CATEGORY_KEYS]
    if by_year:
        keys.append(F.year("date_vente").alias("annee"))
    keys.append(mois.alias("mois"))
    extra = [F.count(F.lit(1)).alias("nb_lignes")] if by_year else []
    out = dated.groupBy(*keys).agg(
        F.sum("quantite").cast("bigint").alias("quantite_totale"), *extra,
        mean_of("stock").alias("stock_moyen"),
        mean_of("marge").alias("marge_moyenne"),
        mean_of("pfht").alias("pfht_moyen"))
    if by_year:
        return out.select(*CATEGORY_KEYS, "annee", "mois", "quantite_totale", "nb_lignes",
                          "stock_moyen", "marge_moyenne", "pfht_moyen")
    return out.select(*CATEGORY_KEYS, "mois", quarter_of_month("mois").alias("trimestre"),
                      season4("mois").alias("saison"), "quantite_totale", "stock_moyen",
                      "marge_moyenne", "pfht_moyen")


def min_demand(demand: DataFrame, minimum: int = MIN_DEMAND) -> DataFrame:
    """Keep groups of at least ``minimum`` boxes (applied before the split)."""
    return demand.where(F.col("quantite_totale") >= minimum)


def temporal_split(demand: DataFrame, last_train_month: int = LAST_TRAIN_MONTH) -> DataFrame:
    """Label rows ``jeu = 'train'`` up to ``last_train_month``, ``'test'`` after."""
    return demand.withColumn(
        "jeu", F.when(F.col("mois") <= last_train_month, "train").otherwise("test"))


def category_demand_split(training: DataFrame) -> DataFrame:
    """Tier demand, filtered to groups of at least five boxes and split by month."""
    return temporal_split(min_demand(category_monthly_demand(training)))


def yearly_demand_split(training: DataFrame, first_test_month: str) -> DataFrame:
    """Tier demand with years kept apart, split at a date.

    Groups of at least five boxes before ``first_test_month`` (``YYYY-MM-01``) are
    ``'train'``, all later ones ``'test'``, so no model learns from sales after its test rows.
    """
    groups = min_demand(category_monthly_demand(training, by_year=True)).drop("nb_lignes")
    month = F.make_date("annee", "mois", F.lit(1))
    return groups.withColumns({
        "trimestre": quarter_of_month("mois"), "saison": season4("mois"),
        "jeu": F.when(month < F.lit(first_test_month).cast("date"), "train").otherwise("test")})


def network_months(pharmacies: DataFrame, villes: DataFrame, regions: DataFrame,
                   medicaments: DataFrame, tiers: Sequence[str]) -> DataFrame:
    """The model inputs of every pharmacy, tier and calendar month, sold or not.

    Stock and margin are the pharmacy's own, the price is the tier's mean in the catalogue.
    Pharmacies without a known city and region are left out.
    """
    prices = medicaments.groupBy("categorie").agg(mean_of("pfht").alias("pfht_moyen"))
    placed = (pharmacies.join(villes.select("id_ville", "id_region", F.col("nom_ville").alias("ville")), "id_ville")
              .join(regions.select("id_region", F.col("nom_region").alias("region")), "id_region"))
    months = (placed.select("id_pharmacie", F.col("nom").alias("pharmacie"), "ville", "region",
                            F.col("stock").alias("stock_moyen"), F.col("marge").alias("marge_moyenne"),
                            F.explode(F.array(*map(F.lit, tiers))).alias("categorie"))
              .withColumn("mois", F.explode(F.sequence(F.lit(1), F.lit(12)))))
    return months.join(prices, "categorie", "left").withColumns(
        {"trimestre": quarter_of_month("mois"), "saison": season4("mois")})


def seeded_split(groups: DataFrame, keys: Sequence[str], test_fraction: float = 0.2,
                 seed: int = 42) -> DataFrame:
    """Label a ``test_fraction`` of groups ``'test'`` and the rest ``'train'``.

    Groups are ordered by a seeded hash of their key (the key itself breaks hash
    ties) and the first ``ceil(test_fraction * n)`` form the test set, so the
    split depends only on the seed and the keys, never on partitioning, and its
    size is exact. Counts per range of hashes tell in which range the set ends, and
    only the groups of that range are sorted.
    """
    key_hash = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    hashed = materialize(groups.withColumns({
        "_h": key_hash, "_range": F.shiftright(key_hash, 64 - HASH_RANGE_BITS)}), "hashed_groups")
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sizes = hashed.groupBy("_range").agg(F.count(F.lit(1)).alias("n"))
    n_test = F.ceil(F.sum("n").over(whole).cast("double") * F.lit(float(test_fraction)))
    last = sizes.select("_range", (n_test - F.sum("n").over(Window.orderBy("_range")) + F.col("n"))
                        .alias("wanted")).where("wanted > 0").orderBy(F.desc("_range")).first()
    if last is None:
        return hashed.withColumn("jeu", F.lit("train")).drop("_h", "_range")
    position = F.row_number().over(Window.partitionBy("_range").orderBy("_h", *keys))
    label = lambda test: F.when(test, "test").otherwise("train")
    cut = hashed.where(F.col("_range") == last["_range"]).withColumn("jeu", label(position <= last["wanted"]))
    rest = hashed.where(F.col("_range") != last["_range"]).withColumn(
        "jeu", label(F.col("_range") < last["_range"]))
    return rest.unionByName(cut).drop("_h", "_range")


# --- the product-level table -------------------------------------------------------

PRODUCT_TEXT = ("medicament", "pharmacie", "saison", "categorie", "ville", "region")
PRODUCT_FEATURES = ("medicament_enc", "pharmacie_enc", "mois", "trimestre", "saison_enc",
                    "categorie_enc", "ville_enc", "region_enc", "pfht", "stock", "marge",
                    "nb_transactions")


def label_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Dictionaries ``(column_name, value, code)`` of several text columns at once.

    The distinct non-null values of each column are numbered from 0 in code-point
    order. All columns are ranked in one distributed pass (ordered by column name,
    then value); each column's first position is subtracted, from a table with one
    row per column. The dictionary is written once as a table, because every
    column's encoding join reads it again.
    """
    wide = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    stacked = wide.unpivot([], list(columns), "column_name", "value")
    values = stacked.where(F.col("value").isNotNull()).distinct()
    ranked = running_totals(values, ["column_name", "value"], position_col="_pos")
    starts = ranked.groupBy("column_name").agg(F.min("_pos").alias("_start"))
    codes = (ranked.join(F.broadcast(starts), "column_name")
             .select("column_name", "value",
                     (F.col("_pos") - F.col("_start")).cast("int").alias("code")))
    return materialize(codes, "label_codes")


def encode(df: DataFrame, codes: DataFrame, column: str) -> DataFrame:
    """Add ``{column}_enc`` from a dictionary built by :func:`label_codes`."""
    one = codes.where(F.col("column_name") == column).select(
        F.col("value").alias(column), F.col("code").alias(f"{column}_enc"))
    return df.join(one, column)


def _dealt(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The lines in partitions by the keys that they are about to be grouped by.

    What one pharmacy sells of one product in a month is a few lines, so summing up before
    the shuffle would save little and keep nearly every line of an input split in memory.
    """
    return lines.repartition(*keys)


PRODUCT_KEYS = ("medicament", "pharmacie", "mois", "trimestre", "saison", "categorie", "ville",
                "region", "pfht", "stock", "marge")


def product_groups(training: DataFrame) -> DataFrame:
    """Boxes, lines and revenue per combination of the product model's keys, nulls included,
    over the dated sale lines. Written once, as codes and demand are both read from it."""
    by = [key for key in PRODUCT_KEYS if key != "trimestre"]
    dated = training.where(F.col("date_vente").isNotNull()).select(
        *[F.month("date_vente").alias(key) if key == "mois" else key for key in by], "quantite", "prix_vente")
    groups = _dealt(dated, by).groupBy(*by).agg(
        F.sum("quantite").cast("bigint").alias("quantite_totale"),
        F.count(F.lit(1)).alias("nb_transactions"),
        F.sum("prix_vente").cast("double").alias("ca_total"))
    return materialize(groups.withColumn("trimestre", quarter_of_month("mois")), "product_groups")


def encoded_demand(groups: DataFrame, codes: DataFrame, keep_names: bool = False) -> DataFrame:
    """:func:`product_groups` without null keys, text keys replaced by their codes.

    With ``keep_names`` the product, pharmacy and tier names stay alongside the codes.
    """
    groups = groups.dropna(subset=list(PRODUCT_KEYS))
    for column in PRODUCT_TEXT:
        groups = encode(groups, codes, column)
    cols = ["medicament_enc", "pharmacie_enc", "mois", "trimestre", "saison_enc",
            "categorie_enc", "ville_enc", "region_enc",
            F.col("pfht").cast("double").alias("pfht"), "stock",
            F.col("marge").cast("double").alias("marge"),
            "quantite_totale", "nb_transactions", "ca_total"]
    if keep_names:
        cols += ["medicament", "pharmacie", "categorie"]
    return groups.select(*cols)


def product_monthly_demand(training: DataFrame) -> DataFrame:
    """Boxes, lines and revenue per product, pharmacy and month, with label codes.

    Text keys (saison and categorie as stored on the sale, city, region, pharmacy and
    product names) become zero-based codes in code-point order, numbered over all dated
    sale lines; groups with a null key are left out after that.
    """
    groups = product_groups(training)
    return encoded_demand(groups, label_codes(groups, PRODUCT_TEXT))


def product_demand_groups(training: DataFrame) -> DataFrame:
    """Boxes per (product, pharmacy, month, saison and tier as stored, city, region)."""
    keys = ["medicament", "pharmacie", "mois", "saison", "categorie", "ville", "region"]
    lines = training.where(F.col("date_vente").isNotNull()).withColumn("mois", F.month("date_vente")).select(
        *keys, "quantite")
    return _dealt(lines, keys).groupBy(*keys).agg(F.sum("quantite").cast("bigint").alias("quantite_totale"))


def product_demand_split(training: DataFrame, test_fraction: float = 0.2,
                         seed: int = 42) -> DataFrame:
    """A seeded 80/20 holdout of the product demand groups."""
    groups = product_demand_groups(training)
    keys = ["medicament", "pharmacie", "mois", "saison", "categorie", "ville", "region"]
    split = seeded_split(groups, keys, test_fraction, seed)
    return split.select("medicament", "pharmacie", "mois", "categorie", "quantite_totale", "jeu")
