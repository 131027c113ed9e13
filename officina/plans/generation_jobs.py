"""Synthetic catalogues, networks, sales and deliveries generated from the network tables of a location.

They let a team exercise the analyses at any size on realistic, seeded data
built around their own catalogue, pharmacies and patients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import generation, quality
from ..sources import store
from .common import tables
from .storage_jobs import _home

# The tables of a generated network, and the check of their keys, which is written last.
INVENTED, KEY_CHECK = ("pharmacies", "patients", "ventes", "approvisionnement"), "controle_des_cles"


def generate_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Invented products in place of the catalogue under ``location``, so that it can be shared."""
    return generation.generate_catalog(tables(spark, location).medicaments)


def generate_sales(spark: SparkSession, location: str) -> DataFrame:
    """Seeded sale lines for the patients and catalogue under ``location``."""
    t = tables(spark, location)
    return generation.generate_sales(t.patients, t.medicaments)


def generate_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Seeded monthly deliveries for the pharmacies and catalogue under ``location``."""
    t = tables(spark, location)
    return generation.generate_deliveries(t.pharmacies, t.medicaments)


def latest_network(spark: SparkSession, location: str) -> str:
    """The folder of the newest network invented from ``location``, one folder per table."""
    return store.latest_version(spark, _home(spark, "invented_network", location), KEY_CHECK)


def generate_network(spark: SparkSession, location: str) -> DataFrame:
    """An invented network of the size of the one under ``location``, to share without real people.

    Writes its pharmacies, patients, a year of sales and monthly deliveries as typed tables, and how
    often each of their declared keys is broken (see :func:`latest_network`). Returns
    the patients with their pharmacies.
    """
    t = tables(spark, location)
    target = store.next_version(spark, _home(spark, "invented_network", location))

    def written(name: str, table: DataFrame) -> DataFrame:
        store.write_table(table, name, target)
        return store.read_stored(spark, target, name)

    shops, people = generation.generate_network(t.villes, t.grossistes, t.pharmacies, t.patients)
    shops, people = written("pharmacies", shops), written("patients", people)
    trade = t.override(pharmacies=shops, patients=people,
                       ventes=written("ventes", generation.generate_sales(people, t.medicaments)),
                       approvisionnement=written("approvisionnement",
                                                 generation.generate_deliveries(shops, t.medicaments)))
    quality.constraint_report(trade, INVENTED).write.parquet(f"{target}/{KEY_CHECK}")
    return people.select("id_patient", F.col("nom").alias("patient"), "id_ville", "consommation_annuelle_boites",
                         "depense_annuelle", "id_pharmacie").join(
        shops.select("id_pharmacie", F.col("nom").alias("pharmacie"), "id_grossiste", "stock", "marge"),
        "id_pharmacie", "left").select(
        "id_patient", "patient", "id_ville", "consommation_annuelle_boites", "depense_annuelle",
        "id_pharmacie", "pharmacie", "id_grossiste", "stock", "marge")
