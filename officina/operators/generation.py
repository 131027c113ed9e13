"""Seeded synthetic catalogues, networks, sales and deliveries, generated on the executors.

Every random draw is a uniform number in (0, 1) computed from a hash of the
seed, the purpose of the draw and the row's key, so the same seed gives the same
tables whatever the partitioning or the number of executors. Row numbering uses
distributed running totals, never a single-partition window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import season3
from ..functions.pricing import TIER_PRICE_RANGES, sale_price
from .ranking import running_totals

YEAR = 2024

# Letters of invented names: 16 and 4 of them, so that a syllable has 6 bits.
CONSONANTS, VOWELS = "bcdfgklmnprstvxz", "aeio"

_TWO_53 = float(1 << 53)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform draw in (0, 1) from the seed, the draw's purpose and the row key."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *keys)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def uniform_int(seed: int, purpose: str, lo: int, hi: int, *keys: Column) -> Column:
    """A uniform integer in ``[lo, hi]``."""
    return (F.lit(lo) + F.floor(uniform(seed, purpose, *keys) * F.lit(hi - lo + 1))).cast("long")


def permuted(number: Column, bits: int, seed: int, purpose: str) -> Column:
    """A different number below ``2**bits`` for each one, in an order that the seed decides.

    A Feistel network: each round mixes a hash of one half into the other, which can be
    undone, so no two numbers meet. ``bits`` is even.
    """
    half = bits // 2
    left, right = F.shiftright(number, half), number.bitwiseAND(F.lit((1 << half) - 1))
    for turn in range(4):
        mixed = F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), F.lit(turn), right), F.lit(1 << half))
        left, right = right, left.bitwiseXOR(mixed)
    return F.shiftleft(left, half).bitwiseOR(right)


def invented_name(number: Column, syllables: int) -> Column:
    """A name of as many syllables, different for each number below ``64**syllables``."""
    letter = lambda letters, place: F.substr(F.lit(letters), (place + 1).cast("int"), F.lit(1))
    parts = []
    for n in range(syllables):
        digit = F.shiftright(number, 6 * n).bitwiseAND(F.lit(63))
        parts += [letter(CONSONANTS, F.shiftright(digit, 2)), letter(VOWELS, digit.bitwiseAND(F.lit(3)))]
    return F.initcap(F.concat(*parts))


def generate_catalog(medicaments: DataFrame, seed: int = 42) -> DataFrame:
    """An invented product for each given one with a known tier, under its id and tier.

    Products are numbered by id, and a permutation of the numbers spells their names: no two
    share one, and neighbours do not look alike. Prices are drawn evenly, to the cent, from
    the tier's range. Names and prices of the given products are not read.
    """
    products = medicaments.select("id_medicament", "categorie").where(F.col("categorie").isin(*TIER_PRICE_RANGES))
    numbered = running_totals(products, ["id_medicament"], position_col="_n")
    # Whole syllables have 6 bits; three of them name a quarter of a million products.
    syllables = max(3, -(-products.count().bit_length() // 6))
    bits = 6 * syllables
    price = F.coalesce(*[
        F.when(F.col("categorie") == tier,
               uniform_int(seed, "catalogue price", 100 * low, 100 * high, F.col("id_medicament")))
        for tier, (low, high) in TIER_PRICE_RANGES.items()])
    name = invented_name(permuted(F.col("_n") - 1, bits, seed, "catalogue name"), syllables)
    return numbered.select("id_medicament", name.alias("nom"), "categorie",
                           (price.cast("decimal(20,0)") / 100).cast("decimal(12,2)").alias("pfht"))


def normal(seed: int, purpose: str, mean: float, deviation: float, *keys: Column) -> Column:
    """A normal draw, by the Box-Muller formula from two uniform ones."""
    radius = F.sqrt(F.lit(-2.0) * F.log(uniform(seed, f"{purpose} radius", *keys)))
    return F.lit(mean) + F.lit(deviation) * radius * F.cos(
        F.lit(2 * math.pi) * uniform(seed, f"{purpose} angle", *keys))


def _numbered_in(rows: DataFrame, group: str, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` with their place ``_n`` in the order of group and key, and per group the place
    before its first row (``_before``) and its ``_size``.

    All rows are put in order together, so a group that holds most of them is not one task's work.
    """
    ordered = running_totals(rows, [group, key], position_col="_n")
    return ordered, ordered.groupBy(group).agg((F.min("_n") - 1).alias("_before"), F.count("*").alias("_size"))


def _drawn_from(rows: DataFrame, pool: DataFrame, groups: DataFrame, group: str, draw: Column) -> DataFrame:
    """``rows``, each with an evenly drawn row of the numbered ``pool``: one of its own group, or of
    the whole pool if that has none in the group. An empty pool leaves nulls."""
    everything = groups.agg(F.coalesce(F.sum("_size"), F.lit(0))).scalar()
    place = F.coalesce(F.col("_before") + F.floor(draw * F.col("_size")), F.floor(draw * everything)) + 1
    wanted = rows.join(groups, group, "left").withColumn("_n", place).drop("_before", "_size")
    return wanted.join(pool.drop(group, "n_total"), "_n", "left").drop("_n")


def generate_network(villes: DataFrame, grossistes: DataFrame, pharmacies: DataFrame, patients: DataFrame,
                     seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Invented pharmacies and patients, as many in each city as the given ones.

    Of the given rows only id and city are read; rows in an unknown city are left out. Names are
    the city's with a number. All pharmacies of a city buy from one wholesaler, of the city's region if
    it has any. Patients go to a pharmacy of their city, or to any if it has none.
    """
    cities = villes.select("id_ville", "nom_ville", "id_region")
    pool, regions = _numbered_in(grossistes.select("id_grossiste", "id_region"), "id_region", "id_grossiste")
    suppliers = _drawn_from(cities, pool, regions, "id_region", uniform(seed, "wholesaler", F.col("id_ville")))

    def named(given: DataFrame, key: str, prefix: str, sep: str) -> DataFrame:
        ordered, groups = _numbered_in(given.select(key, "id_ville").join(
            suppliers.select("id_ville", "nom_ville", "id_grossiste"), "id_ville"), "id_ville", key)
        number = (F.col("_n") - F.col("_before")).cast("string")
        return ordered.join(groups, "id_ville").withColumn(
            "nom", F.concat(F.lit(prefix), "nom_ville", F.lit(sep), number))

    shop, person = F.col("id_pharmacie"), F.col("id_patient")
    shops = named(pharmacies, "id_pharmacie", "Pharmacie ", " ").select(
        "id_pharmacie", "nom", "id_ville", "id_grossiste", uniform_int(seed, "stock", 500, 2000, shop).alias("stock"),
        (uniform_int(seed, "margin", 2000, 3400, shop).cast("decimal(20,0)") / 100).cast("decimal(5,2)").alias("marge"))
    pool, by_city = _numbered_in(shops.select("id_pharmacie", "id_ville"), "id_ville", "id_pharmacie")
    boxes = F.greatest(F.lit(1), normal(seed, "boxes", 12.26, 3.0, person).cast("long")).cast("long")
    people = _drawn_from(named(patients, "id_patient", "Patient_", "_").select("id_patient", "nom", "id_ville"),
                         pool, by_city, "id_ville", uniform(seed, "pharmacy", person))
    return shops, people.select(
        "id_patient", "nom", "id_ville", "id_pharmacie", boxes.alias("consommation_annuelle_boites"),
        F.lit(500).cast("decimal(12,2)").alias("depense_annuelle"))


def _indexed_products(medicaments: DataFrame) -> tuple[DataFrame, Column]:
    """Products numbered 0..n-1 by id, and n as a scalar."""
    products = medicaments.select("id_medicament", "categorie", "pfht")
    ranked = running_totals(products, ["id_medicament"], position_col="_idx")
    indexed = ranked.select((F.col("_idx") - 1).alias("_idx"), "id_medicament", "categorie", "pfht")
    return indexed, products.select(F.count(F.lit(1))).scalar()


def generate_sales(patients: DataFrame, medicaments: DataFrame, year: int = YEAR,
                   seed: int = 42) -> DataFrame:
    """One sale per box of yearly consumption, at the patient's own pharmacy.

    The product is uniform over the catalogue; 1, 2 or 3 boxes with weights
    70/25/5; the date is 1 January plus 0-364 days; the price is the regulated
    price of the product's tier and the season the three-season label. Lines are
    numbered by patient: only the patients are put in order, not their lines.
    """
    products, n_products = _indexed_products(medicaments)
    boxes = F.col("consommation_annuelle_boites")
    buyers = running_totals(
        patients.where(F.col("id_pharmacie").isNotNull() & (boxes >= 1)).select(
            "id_patient", "id_pharmacie", boxes.alias("boxes")), ["id_patient"], ["boxes"])
    p = buyers.select("id_patient", "id_pharmacie", (F.col("cum_boxes") - F.col("boxes")).alias("_before"),
                      F.explode(F.sequence(F.lit(1), F.col("boxes"))).alias("k"))
    key = [F.col("id_patient"), F.col("k")]
    u_q = uniform(seed, "quantity", *key)
    lines = p.withColumns({
        "_idx": F.floor(uniform(seed, "product", *key) * n_products.cast("double")).cast("long"),
        "quantite": F.when(u_q < 0.70, 1).when(u_q < 0.95, 2).otherwise(3).cast("long"),
        "date_vente": F.date_add(F.make_date(F.lit(year), F.lit(1), F.lit(1)),
                                 F.floor(uniform(seed, "day", *key) * 365).cast("int")),
    })
    lines = lines.join(products, "_idx")
    return lines.select(
        (F.col("_before") + F.col("k")).cast("long").alias("id_vente"), "id_patient", "id_pharmacie", "id_medicament", "quantite",
        sale_price("pfht", "categorie", "quantite").alias("prix_vente"), "categorie",
        "date_vente", season3(F.month("date_vente")).alias("saison"))


def generate_deliveries(pharmacies: DataFrame, medicaments: DataFrame, year: int = YEAR,
                        seed: int = 42) -> DataFrame:
    """One delivery per pharmacy and month from the pharmacy's wholesaler: a day
    from 1 to 28, a uniform product, 50-300 boxes, status ``livré``."""
    products, n_products = _indexed_products(medicaments)
    ph = pharmacies.where(F.col("id_grossiste").isNotNull()).select(
        "id_pharmacie", "id_grossiste", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("mois"))
    key = [F.col("id_pharmacie"), F.col("mois")]
    rows = ph.withColumns({
        "_idx": F.floor(uniform(seed, "product", *key) * n_products.cast("double")).cast("long"),
        "quantite_livree": uniform_int(seed, "boxes", 50, 300, *key),
        "date_livraison": F.make_date(F.lit(year), F.col("mois"),
                                      uniform_int(seed, "day", 1, 28, *key).cast("int")),
    })
    rows = rows.join(products.select("_idx", "id_medicament"), "_idx")
    numbered = running_totals(rows, ["id_pharmacie", "mois"], position_col="id_appro")
    return numbered.select("id_appro", "id_grossiste", "id_pharmacie", "id_medicament",
                           "quantite_livree", "date_livraison", F.lit("livré").alias("statut"))
