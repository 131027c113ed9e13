"""Monthly demand that follows the sales as they arrive.

The sums behind each group of the demand table are the stream's state, so a line changes its
group whenever it comes, however old its date. After each micro-batch only the groups that
changed are written; the newest row of a group is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.demand import CATEGORY_KEYS, category_monthly_demand
from ..operators.views import training_sales
from ..sources.tables import Tables
from .batches import finish, read_batches, start_batches

GROUP = (*CATEGORY_KEYS, "annee", "mois")


def _demand(t: Tables, sales: DataFrame) -> DataFrame:
    """The demand by year of ``sales`` joined to the other tables as they stand, and the
    number of lines, which grows with every change."""
    demand = category_monthly_demand(training_sales(t.override(ventes=sales)), by_year=True)
    return demand.withColumn("quantite_totale", F.coalesce("quantite_totale", F.lit(0).cast("bigint")))


def start_demand(t: Tables, sales: DataFrame, output: str, checkpoint: str,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start keeping the demand of a stream of sales up to date in the table at ``output``.

    The query processes everything present and stops, or with ``processing_time`` goes on polling.
    """
    return start_batches(_demand(t, sales), output, checkpoint, output_mode="update",
                         processing_time=processing_time)


def read_demand(t: Tables, output: str) -> DataFrame:
    """The demand table as of the last whole batch, one row per group.

    A group's number of lines only grows, so its newest row is the one with most lines.
    """
    rows = read_batches(t.spark, output, _demand(t, t.ventes).schema)
    values = [c for c in rows.columns if c not in GROUP]
    newest = rows.groupBy(*GROUP).agg(F.max_by(F.struct(*values), "nb_lignes").alias("newest"))
    return newest.select(*GROUP, *[F.col(f"newest.{c}").alias(c) for c in values]).select(*rows.columns)


def update_demand(t: Tables, sales: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Add all sales now present in the stream and return the demand table.

    Run it again with the same ``output`` and ``checkpoint`` after new files arrive to add only
    those.
    """
    finish(start_demand(t, sales, output, checkpoint))
    return read_demand(t, output)
