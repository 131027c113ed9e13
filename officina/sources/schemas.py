"""Declared types of the nine network tables.

Keys and counts are 64-bit integers, money is decimal with two places so that
sums do not depend on row order, dates are dates and the request time is a
timestamp. Column names stay French: they are the data contract of the source
system.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


REGIONS = _schema(("id_region", LongType()), ("nom_region", StringType()))

VILLES = _schema(("id_ville", LongType()), ("nom_ville", StringType()),
                 ("id_region", LongType()))

GROSSISTES = _schema(("id_grossiste", LongType()), ("nom_grossiste", StringType()),
                     ("id_region", LongType()), ("capacite_livraison", LongType()))

MEDICAMENTS = _schema(("id_medicament", LongType()), ("nom", StringType()),
                      ("categorie", StringType()), ("pfht", DecimalType(12, 2)))

PHARMACIES = _schema(("id_pharmacie", LongType()), ("nom", StringType()),
                     ("id_ville", LongType()), ("id_grossiste", LongType()),
                     ("stock", LongType()), ("marge", DecimalType(5, 2)))

PATIENTS = _schema(("id_patient", LongType()), ("nom", StringType()),
                   ("id_ville", LongType()), ("id_pharmacie", LongType()),
                   ("consommation_annuelle_boites", LongType()),
                   ("depense_annuelle", DecimalType(12, 2)))

VENTES = _schema(("id_vente", LongType()), ("id_patient", LongType()),
                 ("id_pharmacie", LongType()), ("id_medicament", LongType()),
                 ("quantite", LongType()), ("prix_vente", DecimalType(14, 2)),
                 ("categorie", StringType()), ("date_vente", DateType()),
                 ("saison", StringType()))

APPROVISIONNEMENT = _schema(("id_appro", LongType()), ("id_grossiste", LongType()),
                            ("id_pharmacie", LongType()), ("id_medicament", LongType()),
                            ("quantite_livree", LongType()), ("date_livraison", DateType()),
                            ("statut", StringType()))

REQUETES = _schema(("request_id", LongType()), ("recu_le", TimestampType()),
                   ("body", StringType()))

SCHEMAS: dict[str, StructType] = {
    "regions": REGIONS,
    "villes": VILLES,
    "grossistes": GROSSISTES,
    "medicaments": MEDICAMENTS,
    "pharmacies": PHARMACIES,
    "patients": PATIENTS,
    "ventes": VENTES,
    "approvisionnement": APPROVISIONNEMENT,
    "requetes": REQUETES,
}

# The eight tables of the network itself; requests are a separate feed.
NETWORK_TABLES = ("regions", "villes", "grossistes", "medicaments", "pharmacies",
                  "patients", "ventes", "approvisionnement")

# Delivery status written when the source leaves it empty.
DEFAULT_STATUT = "livré"
