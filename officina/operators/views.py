"""The joined views every analysis starts from.

All joins are inner equi-joins on foreign keys, so a fact row with a null or
dangling key drops out and repeated fact rows stay. Each dimension is joined on
its own, so that Spark knows its size and broadcasts those below its threshold; a
joined dimension counts as the product of its parts and would have the sales
shuffled. The large dimensions come first, while the lines are still narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.economics import line_economics
from ..sources.tables import Tables


def with_pharmacy(lines: DataFrame, t: Tables) -> DataFrame:
    """Lines with their pharmacy and the names of its city and region."""
    pharmacies = t.pharmacies.select("id_pharmacie", F.col("nom").alias("pharmacie"), "id_ville",
                                     "id_grossiste", "stock", "marge")
    villes = t.villes.select("id_ville", F.col("nom_ville").alias("ville"), "id_region")
    regions = t.regions.select("id_region", F.col("nom_region").alias("region"))
    return lines.join(pharmacies, "id_pharmacie").join(villes, "id_ville").join(regions, "id_region")


def product_dim(t: Tables, categorie_alias: str = "categorie") -> DataFrame:
    return t.medicaments.select("id_medicament", F.col("nom").alias("medicament"),
                                F.col("categorie").alias(categorie_alias), "pfht")


def patient_dim(t: Tables) -> DataFrame:
    return t.patients.select("id_patient", F.col("nom").alias("patient"))


def _sales_core(t: Tables, with_patient: bool, sale_tier: bool) -> DataFrame:
    ventes = t.ventes
    if not sale_tier:
        ventes = ventes.drop("categorie")
    products = product_dim(t, "categorie" if not sale_tier else "categorie_produit")
    if sale_tier:
        products = products.drop("categorie_produit")
    df = ventes.join(products, "id_medicament")
    if with_patient:
        df = df.join(patient_dim(t), "id_patient")
    return with_pharmacy(df, t)


def global_view(t: Tables) -> DataFrame:
    """Six-table sales view; ``categorie`` is the tier keyed on the sale."""
    df = _sales_core(t, with_patient=True, sale_tier=True)
    return df.select("id_vente", "date_vente", "saison", "quantite", "prix_vente",
                     "categorie", "medicament", "pfht", "pharmacie", "stock", "marge",
                     "ville", "region", "patient")


def analysis_sales(t: Tables) -> DataFrame:
    """Six-table sales view for analysis; ``categorie`` is the product's own tier."""
    df = _sales_core(t, with_patient=True, sale_tier=False)
    return df.select("id_vente", "region", "ville", "patient", "pharmacie", "id_grossiste",
                     "medicament", "categorie", "quantite", "prix_vente", "date_vente",
                     "saison", "pfht", "stock", "marge")


def sales_with_economics(t: Tables) -> DataFrame:
    """:func:`analysis_sales` plus decimal ``ca``, ``cout`` and ``profit``."""
    return line_economics(analysis_sales(t), ratios=False)


def patient_sales(t: Tables) -> DataFrame:
    """Sales with a known patient, product and pharmacy, by patient id, with the pharmacy's stock."""
    return _sales_core(t, with_patient=True, sale_tier=True).select(
        "id_vente", "date_vente", "id_patient", "prix_vente", "stock")


def training_sales(t: Tables) -> DataFrame:
    """Five-table view without patients, so sales with no patient survive.

    ``categorie`` and ``saison`` are as stored on the sale.
    """
    df = _sales_core(t, with_patient=False, sale_tier=True)
    return df.select("id_vente", "date_vente", "quantite", "prix_vente", "categorie",
                     "saison", "medicament", "pfht", "pharmacie", "stock", "marge",
                     "ville", "region")


def wholesaler_deliveries(t: Tables) -> DataFrame:
    """Deliveries with their delivering wholesaler and receiving pharmacy."""
    grossistes = t.grossistes.select("id_grossiste", "nom_grossiste", "capacite_livraison")
    pharmacies = t.pharmacies.select("id_pharmacie", F.col("nom").alias("pharmacie"))
    df = t.approvisionnement.join(grossistes, "id_grossiste")
    df = df.join(pharmacies, "id_pharmacie")
    return df.select("id_appro", "id_grossiste", "nom_grossiste", "capacite_livraison",
                     "id_pharmacie", "pharmacie", "id_medicament", "quantite_livree",
                     "date_livraison", "statut")
