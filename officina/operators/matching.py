"""Find the pharmacy, city and price tier that a forecast request means.

Texts match if they are equal once case, accents and surrounding white space are ignored. Spark's
collations compare them that way within ordinary joins, whether an accented letter is
stored as one character or as two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scoring import KEYS, parse_requests

TIERS = ("T1", "T2", "T3", "T4")
NAMED = ("pharmacie", "ville", "categorie")


def loosely(text: Column) -> Column:
    """The text without surrounding white space, of a type that compares letters only by their base."""
    return F.collate(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), "UNICODE_CI_AI")


def _names(requests: DataFrame) -> DataFrame:
    """The texts that each request gives; null for other values and for bodies that are no JSON objects."""
    kind = lambda key: F.schema_of_variant(F.try_variant_get(F.try_parse_json("body"), f"$.{key}", "variant"))
    # Objects that repeat a key are no variants; the values of those pass as texts.
    text = lambda key: F.when(F.col(KEYS).isNotNull() & F.coalesce(kind(key) == "STRING", F.lit(True)),
                              F.col(f"_j_{key}"))
    return parse_requests(requests.select("request_id", "body")).select(
        "request_id", *[text(key).alias(key) for key in NAMED])


def match_requests(requests: DataFrame, pharmacies: DataFrame, cities: DataFrame) -> DataFrame:
    """``id_pharmacie``, ``id_ville`` and ``categorie`` meant by each request, and ``statut``.

    A value is null if nothing or more than one thing matches. Of several pharmacies with a matching
    name, only those in the matched city count. ``statut`` is ``inconnu`` if any value is
    null, ``exact`` if all texts are as stored, else ``corrige``.
    """
    only = lambda column, name: F.when(F.count(F.lit(1)) == 1, F.first(column)).alias(name)
    known_cities = cities.groupBy(loosely(F.col("nom_ville")).alias("v")).agg(
        only("id_ville", "id_ville"), only("nom_ville", "nom_ville"))
    shops = pharmacies.select(loosely(F.col("nom")).alias("p"), "id_pharmacie", "nom", F.col("id_ville").alias("lieu"))
    anywhere = shops.groupBy("p").agg(only("id_pharmacie", "seule"), only("nom", "nom_seule"))
    in_city = shops.groupBy("p", "lieu").agg(only("id_pharmacie", "locale"), only("nom", "nom_locale"))

    tier = F.coalesce(*[F.when(loosely(F.col("categorie")) == loosely(F.lit(t)), F.lit(t)) for t in TIERS])
    asked = _names(requests).withColumns({
        "p_": loosely(F.col("pharmacie")), "v_": loosely(F.col("ville")), "tier": tier})
    found = (asked.join(known_cities, F.col("v_") == F.col("v"), "left")
             .join(anywhere.withColumnRenamed("p", "p1"), F.col("p_") == F.col("p1"), "left")
             .join(in_city, (F.col("p_") == F.col("p")) & (F.col("id_ville") == F.col("lieu")), "left"))
    found = found.select(
        "request_id", F.coalesce("seule", "locale").alias("id_pharmacie"), "id_ville",
        F.col("tier").alias("categorie"),
        ((F.col("pharmacie") == F.coalesce("nom_seule", "nom_locale")) & (F.col("ville") == F.col("nom_ville"))
         & (F.col("categorie") == F.col("tier"))).alias("same"))
    unknown = F.col("id_pharmacie").isNull() | F.col("id_ville").isNull() | F.col("categorie").isNull()
    return found.select("request_id", "id_pharmacie", "id_ville", "categorie", F.when(
        unknown, "inconnu").when(F.col("same"), "exact").otherwise("corrige").alias("statut"))
