"""Near-duplicate vectors by cosine, through small-world graphs per shard.

Vectors are dealt at random to shards, and each shard gets a graph. Blocks of vectors
then query every shard. A graph's beam is widened until an audit against a full
comparison passes, and a query that finds nothing but links is compared with the whole
shard, so large groups are not cut off. Links are verified in double precision.

A graph is stored as one small row per vector, as Spark can sort many small rows in bounded
memory but not rows of many megabytes. Blocks are as large as shards, so graphs are not
copied more often than vectors.

A task returns the number of links of each vector and only as many links as connect
the groups it saw. The work grows with vectors times shards, the price of querying
them all; a shard should be as large as a task's memory allows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officina.llm.common import read_table, with_row_id
from officina.llm.components import connected_components, merge_groups
from officina.llm.small_world import SmallWorld
from officina.session import materialize

LEAST_COSINE = 0.9
RECALL = 0.98
# Vectors in one graph and in one block of queries; both bound the memory of a task.
SHARD_ROWS = 50_000
QUERY_ROWS = 50_000
# A small table is still spread over so many shards and blocks.
MIN_SHARDS = 6

_GRAPH = "width int, shard int, node int, row_id long, vector binary, links binary, beam int"
_FOUND = "row_id long, n_links long, other long"


def _units(rows: pd.DataFrame) -> np.ndarray:
    """Vectors of length 1; scaled first, so that no square overflows or vanishes."""
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_graph(key: tuple, rows: pd.DataFrame, least: float) -> pd.DataFrame:
    rows = rows.sort_values("place")
    vectors = _units(rows)
    graph = SmallWorld(vectors)
    # The first nodes are on several levels; their links follow each other, lowest level first.
    links = [b""] * len(rows)
    for level in graph.levels:
        links[:len(level)] = [lower + own.tobytes() for lower, own in zip(links, level)]
    return pd.DataFrame({
        "width": key[0], "shard": key[1], "node": np.arange(len(rows)), "row_id": rows["row_id"].to_numpy(np.int64),
        "vector": [vector.tobytes() for vector in vectors], "links": links,
        "beam": graph.audited_beam(least, RECALL)})


def _levels(links: pd.Series) -> list[np.ndarray]:
    """The tables of links that :func:`_build_graph` dealt to the nodes."""
    table = np.frombuffer(b"".join(links), dtype=np.int32).reshape(-1, SmallWorld.links)
    height = links.str.len().to_numpy() // (4 * SmallWorld.links)
    first = np.cumsum(height) - height
    return [table[first[height > level] + level] for level in range(height.max())]


def _verified(queries: np.ndarray, vectors: np.ndarray, left: np.ndarray, right: np.ndarray,
              least: float) -> np.ndarray:
    """Which of the pairs have a cosine of at least ``least`` in double precision."""
    rows, at = np.unique(left, return_inverse=True)
    # Where most vectors are links, one product of all is far faster than one for each pair.
    if len(left) > len(rows) * len(vectors) // 8:
        return (queries[rows] @ vectors.T >= least)[at, right]
    size = max(1, (1 << 22) // vectors.shape[1])
    parts = [slice(i, i + size) for i in range(0, len(left), size)]
    return np.concatenate([np.zeros(0, dtype=bool)] + [
        np.einsum("qd,qd->q", queries[left[p]], vectors[right[p]]) >= least for p in parts])


def _query(rows: pd.DataFrame, graphs: pd.DataFrame, least: float) -> pd.DataFrame:
    if not len(rows) or not len(graphs):
        return pd.DataFrame({"row_id": [], "n_links": [], "other": []}, dtype="int64")
    graphs, queries = graphs.sort_values("node"), _units(rows)
    ids, beam = graphs["row_id"].to_numpy(np.int64), int(graphs["beam"].iloc[0])
    vectors = np.frombuffer(b"".join(graphs["vector"])).reshape(len(ids), -1)
    graph = SmallWorld(vectors, _levels(graphs["links"]))
    own = rows["row_id"].to_numpy(np.int64)
    # Queries and nodes in one numbering; every group hangs on its smallest member.
    nodes = np.unique(np.concatenate((own, ids)))
    label, counts = np.arange(len(nodes)), np.zeros(len(own), dtype=np.int64)
    own_place, place = np.searchsorted(nodes, own), np.searchsorted(nodes, ids)
    for left, right in graph.links_in_parts(queries, least, beam):
        sure = (own[left] != ids[right]) & _verified(queries, vectors, left, right, least)
        left, right = left[sure], right[sure]
        counts += np.bincount(left, minlength=len(own))
        merge_groups(label, own_place[left], place[right])
    hung = np.flatnonzero(label != np.arange(len(nodes)))
    return pd.DataFrame({"row_id": np.concatenate((own, nodes[hung])),
                         "n_links": np.concatenate((counts, np.zeros(len(hung), dtype=np.int64))),
                         "other": np.concatenate((own, nodes[label[hung]]))})


def embedding_groups(rows: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each of ``rows`` (``vec_id, embedding``).

    ``component_id`` is the smallest vec_id reachable through links, ``kept`` tells
    whether that is the row's own. Vectors that are null, empty, zero or hold a null or
    non-finite number link with nothing, nor do vectors of different lengths.
    """
    rows = materialize(with_row_id(rows, F.col("vec_id").cast("long"),
                                   F.col("embedding").cast("array<double>")), "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0)).select(
        "row_id", "embedding", F.size("embedding").alias("width"), F.xxhash64("row_id").alias("place"))
    total = usable.count()
    shards, blocks = (max(MIN_SHARDS, -(-total // size)) for size in (SHARD_ROWS, QUERY_ROWS))
    graphs = materialize(usable.withColumn("shard", F.pmod("place", F.lit(shards)).cast("int"))
                         .groupBy("width", "shard").applyInPandas(
                             lambda key, own: _build_graph(key, own, least), _GRAPH), "vector_graphs")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = usable.withColumn("block", F.pmod(F.shiftright("place", 20), F.lit(blocks)).cast("int")) \
        .withColumn("shard", every(shards))
    found = materialize(queries.groupBy("width", "shard", "block").cogroup(
        graphs.withColumn("block", every(blocks)).groupBy("width", "shard", "block")).applyInPandas(
        lambda own, graph: _query(own, graph, least), _FOUND), "vector_links")

    hung = connected_components(found.where("row_id <> other").select("row_id", "other"))
    counts = found.groupBy("row_id").agg(F.sum("n_links").alias("n_links"))
    members = materialize(
        rows.select("row_id", "vec_id").join(counts, "row_id", "left")
        .join(hung.withColumnRenamed("node", "row_id"), "row_id", "left").select(
            "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "row_id").alias("component")), "vector_groups")
    smallest = members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return members.join(smallest, "component").select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_dedup_job(spark: SparkSession, location: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return embedding_groups(read_table(spark, location, "embeddings"))
