"""Connected components of a graph given as a table of links.

Alternating large-star and small-star rounds hang every node on the smallest node
it can reach. Each round is a grouped minimum and a join, so a node with very many
links is combined before the shuffle and split by the skewed-join handling. Every
round is written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from officina.session import materialize


def _hang(links: DataFrame) -> DataFrame:
    """Per ``a``, its smallest ``b``, itself included, as ``low``."""
    return links.groupBy("a").agg(F.min("b").alias("low")) \
        .select("a", F.least("a", "low").alias("low"))


def _round(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = (both.join(_hang(both), "a").where("b > a")
             .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
    low = _hang(large)
    return (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that hangs on a smaller one.

    ``links`` has two columns of node ids of one sortable type; direction, repeats
    and links of a node to itself do not matter. ``component`` is the smallest node
    reachable. Nodes that are the smallest of their component, or that no link
    names, have no row: their component is the node itself.
    """
    first, second = links.columns
    links = materialize(links.select(F.col(first).alias("a"), F.col(second).alias("b"))
                        .where("a <> b").distinct(), "components")
    before = _state(links)
    while before[0]:
        links = materialize(_round(links), "components")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def merge_groups(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of each linked pair; ``label`` ends at each group's smallest position."""
    while True:
        a, b = label[left], label[right]
        if not (apart := a != b).any():
            return
        left, right = left[apart], right[apart]
        low = np.minimum(a[apart], b[apart])
        np.minimum.at(label, np.maximum(a[apart], b[apart]), low)
        while (label[label] != label).any():
            label[:] = label[label]
