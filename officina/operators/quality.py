"""Data-quality checks: declared constraints, regulated prices and keyed tiers.

The source database declares primary keys, required columns and foreign keys
but never enforces the foreign keys. These checks count the violations with
distributed aggregates and anti-joins, or set the lines at fault apart; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.pricing import TIERS, sale_price
from ..sources.tables import Tables

# Required (NOT NULL) columns beyond the primary keys, in table order.
REQUIRED_COLUMNS = (
    ("regions", "nom_region"),
    ("villes", "nom_ville"),
    ("grossistes", "nom_grossiste"),
    ("medicaments", "nom"),
    ("pharmacies", "nom"),
    ("patients", "nom"),
    ("approvisionnement", "id_grossiste"),
    ("approvisionnement", "id_pharmacie"),
    ("approvisionnement", "id_medicament"),
    ("approvisionnement", "quantite_livree"),
    ("approvisionnement", "date_livraison"),
)

# Declared foreign keys: (table, column, referenced table, referenced key).
FOREIGN_KEYS = (
    ("villes", "id_region", "regions", "id_region"),
    ("grossistes", "id_region", "regions", "id_region"),
    ("pharmacies", "id_ville", "villes", "id_ville"),
    ("pharmacies", "id_grossiste", "grossistes", "id_grossiste"),
    ("patients", "id_ville", "villes", "id_ville"),
    ("patients", "id_pharmacie", "pharmacies", "id_pharmacie"),
    ("ventes", "id_patient", "patients", "id_patient"),
    ("ventes", "id_pharmacie", "pharmacies", "id_pharmacie"),
    ("ventes", "id_medicament", "medicaments", "id_medicament"),
    ("approvisionnement", "id_grossiste", "grossistes", "id_grossiste"),
    ("approvisionnement", "id_pharmacie", "pharmacies", "id_pharmacie"),
    ("approvisionnement", "id_medicament", "medicaments", "id_medicament"),
)

PRIMARY_KEYS = (
    ("regions", "id_region"),
    ("villes", "id_ville"),
    ("grossistes", "id_grossiste"),
    ("medicaments", "id_medicament"),
    ("pharmacies", "id_pharmacie"),
    ("patients", "id_patient"),
    ("ventes", "id_vente"),
    ("approvisionnement", "id_appro"),
)


def _declared_checks(t: Tables, table: str, key: str) -> DataFrame:
    """Repeated keys and nulls of one table in a single pass; its foreign keys start at zero."""
    required = [c for name, c in REQUIRED_COLUMNS if name == table]
    counts = t[table].agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("_repeated"),
                          *[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    checks = [("duplicate_key", key, F.col("_repeated")),
              *[("not_null", c, F.col(c)) for c in required],
              *[("foreign_key", c, F.lit(0)) for name, c, _, _ in FOREIGN_KEYS if name == table]]
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                 F.lit(c).alias("column_name"), v.cast("bigint").alias("violations"))
        for rule, c, v in checks])))


def _dangling_references(t: Tables, names: Collection[str]) -> DataFrame:
    """Rows per foreign key of the named tables whose value stands in no row of the table it refers to.

    Each table is read once and reduced to its distinct references before the shuffle, so a
    value that many rows share costs no more than a rare one.
    """
    used, known = [], []
    keys = [key for key in FOREIGN_KEYS if key[0] in names]
    for table in dict.fromkeys(name for name, *_ in keys):
        columns = [c for name, c, _, _ in keys if name == table]
        used.append(t[table].select(*[F.col(c).cast("bigint").alias(c) for c in columns])
                    .unpivot([], columns, "column_name", "value").where(F.col("value").isNotNull())
                    .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("violations"))
                    .withColumn("table_name", F.lit(table)))
    for ref, key in dict.fromkeys((ref, key) for _, _, ref, key in keys):
        users = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"))
                          for name, c, target, _ in keys if target == ref])
        known.append(t[ref].select(F.col(key).cast("bigint").alias("value"), F.inline(users)))
    used, known = reduce(DataFrame.unionByName, used), reduce(DataFrame.unionByName, known)
    return used.join(known, ["table_name", "column_name", "value"], "left_anti").select(
        "table_name", F.lit("foreign_key").alias("rule"), "column_name", "violations")


def constraint_report(t: Tables, names: Collection[str] = tuple(name for name, _ in PRIMARY_KEYS)) -> DataFrame:
    """One row per declared constraint of the named tables with its number of violations (zeros included).

    * duplicate_key: rows minus distinct non-null keys, counted exactly;
    * not_null: null values in a required column;
    * foreign_key: non-null values matching no key of the referenced table.
    """
    parts = [_declared_checks(t, table, key) for table, key in PRIMARY_KEYS if table in names]
    found = reduce(DataFrame.unionByName, [*parts, _dangling_references(t, names)])
    return found.groupBy("table_name", "rule", "column_name").agg(
        F.sum("violations").alias("violations"))


def clean_sales(t: Tables) -> DataFrame:
    """The distinct sale lines with tidy tiers, and in ``motif`` why a line is rejected.

    A tier written in another case or with spaces around it is corrected; other values stay.
    Lines equal in all columns then count once. ``motif`` names the first column at fault: an
    ``id_vente`` that several different lines carry, or a patient, pharmacy or product that
    its table does not hold. It is null for accepted lines, and nulls are no fault.
    """
    tier = F.upper(F.trim("categorie"))
    lines = t.ventes.withColumn(
        "categorie", F.when(tier.isin(*TIERS), tier).otherwise(F.col("categorie"))).distinct()
    shared = lines.groupBy("id_vente").count().where("count > 1").select(
        "id_vente", F.lit(True).alias("_shared"))
    checked = lines.join(shared, "id_vente", "left")
    motif = F.when(F.col("_shared"), "id_vente")
    for column, ref in (("id_patient", "patients"), ("id_pharmacie", "pharmacies"),
                        ("id_medicament", "medicaments")):
        known = t[ref].select(column, F.lit(True).alias(f"_{ref}")).distinct()
        checked = checked.join(known, column, "left")
        motif = motif.when(F.col(column).isNotNull() & F.col(f"_{ref}").isNull(), column)
    return checked.select(*lines.columns, motif.alias("motif"))


def sale_price_audit(ventes: DataFrame, medicaments: DataFrame) -> DataFrame:
    """Sale lines whose stored price differs from the regulated price of the product."""
    products = medicaments.select("id_medicament", "categorie", "pfht")
    df = ventes.drop("categorie").join(products, "id_medicament")
    expected = sale_price("pfht", "categorie", "quantite")
    return (df.withColumn("prix_attendu", expected)
            .where(F.col("prix_attendu").isNotNull() & F.col("prix_vente").isNotNull()
                   & (F.col("prix_vente") != F.col("prix_attendu")))
            .select("id_vente", "id_medicament", "categorie", "quantite", "prix_vente",
                    "prix_attendu",
                    (F.col("prix_vente") - F.col("prix_attendu")).cast("decimal(15,2)").alias("ecart")))


def tier_mismatch_sales(ventes: DataFrame, medicaments: DataFrame) -> DataFrame:
    """Lines whose keyed tier differs from the catalogue tier, per pair of tiers.

    Text is compared exactly (case and spaces count); one null side is a mismatch.
    """
    products = medicaments.select("id_medicament", F.col("categorie").alias("categorie_produit"))
    lines = ventes.select("id_medicament", F.col("categorie").alias("categorie_vente"), "prix_vente")
    df = lines.join(products, "id_medicament")
    return (df.where(~F.col("categorie_vente").eqNullSafe(F.col("categorie_produit")))
            .groupBy("categorie_vente", "categorie_produit")
            .agg(F.count(F.lit(1)).alias("lignes"),
                 F.coalesce(F.sum("prix_vente").cast("double"), F.lit(0.0)).alias("ca")))
