"""Column expressions of the pharmacy domain, all JVM-side built-ins."""

from .calendar import (calendar_features, quarter_of_month, season3, season4,
                       SEASON4_MONTHS)
from .economics import line_economics
from .geography import region_of_city
from .pricing import regulated_margin, sale_price

__all__ = ["calendar_features", "quarter_of_month", "season3", "season4",
           "SEASON4_MONTHS", "line_economics", "region_of_city",
           "regulated_margin", "sale_price"]
