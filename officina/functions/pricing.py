"""Regulated pharmacy pricing.

The margin a pharmacy may add to the ex-factory price (``pfht``) depends on the
product's price tier; the sale price of a line is the price per box plus margin,
times the number of boxes, rounded half up to the cent once, after multiplying.
Arithmetic stays in decimal so that the cent is exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Margin per box by price tier: a share of pfht for T1 and T2, a flat amount in
# dirhams for T3, and the fallback flat amount for any other tier, null included.
MARGIN_RATE_T1 = Decimal("0.3393")
MARGIN_RATE_T2 = Decimal("0.2974")
MARGIN_FLAT_T3 = Decimal("300")
MARGIN_FLAT_OTHER = Decimal("400")

# pfht bounds of each tier, in dirhams.
TIER_PRICE_RANGES = {"T1": (8, 165), "T2": (166, 588), "T3": (589, 1756), "T4": (1757, 4000)}

TIERS = ("T1", "T2", "T3", "T4")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regulated_margin(pfht, categorie) -> Column:
    """Margin per box allowed for a product of tier ``categorie`` and price ``pfht``."""
    pfht, categorie = _col(pfht), _col(categorie)
    return (F.when(categorie == "T1", pfht * F.lit(MARGIN_RATE_T1))
            .when(categorie == "T2", pfht * F.lit(MARGIN_RATE_T2))
            .when(categorie == "T3", F.lit(MARGIN_FLAT_T3))
            .otherwise(F.lit(MARGIN_FLAT_OTHER)))


def sale_price(pfht, categorie, quantite) -> Column:
    """Line total ``round((pfht + margin) * quantite, 2)``, half up, as decimal(14,2);
    null where it does not fit."""
    pfht, quantite = _col(pfht), _col(quantite)
    unit = pfht + regulated_margin(pfht, categorie)
    return F.round(unit * quantite.cast("decimal(20,0)"), 2).try_cast("decimal(14,2)")
