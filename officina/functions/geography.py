"""Region lookup for forecast requests, which name a city but not its region."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cities the scoring service places in Rabat-Salé-Kénitra; every other city
# falls in the default region below.
REQUEST_CITY_REGIONS = {"Rabat": "Rabat-Salé-Kénitra", "Salé": "Rabat-Salé-Kénitra"}
REQUEST_DEFAULT_REGION = "Casablanca-Settat"


def region_of_city(ville, mapping: dict[str, str] | None = None,
                   default: str = REQUEST_DEFAULT_REGION) -> Column:
    """Region of a city by exact name, ``default`` for any other value or null."""
    mapping = REQUEST_CITY_REGIONS if mapping is None else mapping
    v = F.col(ville) if isinstance(ville, str) else ville
    pairs = []
    for city, region in mapping.items():
        pairs += [F.lit(city), F.lit(region)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, v), F.lit(default))
