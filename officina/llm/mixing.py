"""Mix documents of several sources to target weights by Pareto order sampling.

Each source gets a target number of words. Where it exceeds the words that the
source has, every document is first taken whole as often as fits; what remains of
the target is a sample. Longer documents hold more context, so a document's chance ``p``
grows with the square root of its words, such that the expected words are those still needed.
Where that would exceed 1, the document is certain and taken first. Each other one draws a
uniform number ``u`` from a hash of its content and is ranked by ``odds(u) / odds(p)``. The
documents with the lowest ranks are taken until the words reach the target, so that the
size of each source's sample is fixed, not random.

The running count of words needs no ordering of a whole source in one task: words
are first summed per slice of the rank, and only the slice in which the target
falls is ordered. A slice that still holds many documents is sliced again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from officina.llm.common import documents_of, numbered, read_table, with_row_id
from officina.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_COPIES = 2.0
SEED = 20240917
SLICES = 4096
# Documents of one source that a single task may put in order.
ORDERED_ROWS = 200_000
# One line per source passes through the driver to share out the targets.
MAX_SOURCES = 1_000_000


def text_size(text) -> F.Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: dict, weights=WEIGHTS, share: float = SHARE,
                  max_copies: float = MAX_COPIES) -> dict:
    """Target words per source.

    Sources in code point order, null last, take the ``weights`` in turn and share
    ``share`` times all words. None gets over ``max_copies`` times its own words; the
    excess goes to the others by weight, until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, targets = share * sum(sizes.values()), list(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * level > max_copies * sizes[s]]
        if not full:
            return targets | {s: weight[s] * level for s in free}
        for s in full:
            targets[s] = max_copies * sizes[s]
            left -= targets[s]
        free = [s for s in free if s not in targets]
    return targets


def _source_table(sized: DataFrame, **how) -> DataFrame:
    """Per source: its words, target, whole copies of each document and words still to draw."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    sizes = {r["source"]: r["size"] for r in rows}
    table = []
    for source, target in share_targets(sizes, **how).items():
        size = sizes[source]
        whole = int(target // size) if size else 0
        table.append((source, size, float(target), whole, max(0.0, float(target - whole * size))))
    return sized.sparkSession.createDataFrame(
        table, "source string, source_size long, target double, whole long, needed double")


def _chances(rows: DataFrame) -> DataFrame:
    """Per source the rate by which a document's weight becomes its chance, the size from which
    documents are certain, and the words needed beside those.

    ``rows`` has ``source, size, needed``. Going down the different sizes, all larger ones are
    taken as certain until the rate for the rest gives none of them a chance over 1.
    """
    sizes = rows.groupBy("source", "size", "needed").agg((F.count("*") * F.col("size")).alias("words"))
    larger = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    others = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    left = F.col("needed") - F.coalesce(F.sum("words").over(larger), F.lit(0))
    tried = sizes.select("source", "size", left.alias("left"), (
        left / F.sum(F.col("words") * F.sqrt("size")).over(others)).alias("rate"))
    return tried.where(F.col("rate") * F.sqrt("size") <= 1).groupBy("source").agg(
        F.max(F.struct("size", "left", "rate")).alias("c")).select(
        F.col("source").alias("s"), F.col("c.size").alias("largest"), F.col("c.left").alias("left"),
        F.col("c.rate").alias("rate"))


def _draw(rows: DataFrame) -> DataFrame:
    """``row_id`` of the documents drawn: lowest ranks first, up to the words needed.

    ``rows`` has ``row_id, source, size, needed, u, rank``; the rank grows
    with ``u``, from 0 to 1, so slices of ``u`` are slices of the rank. The document at which the sum
    passes the need is taken if that comes nearer to it than leaving it out.
    """
    drawn, low = None, rows.withColumns(
        {"before": F.lit(0).cast("long"), "part": F.lit(0.0), "width": F.lit(1.0)})
    while True:
        # ``u`` runs over [part, part + width); cut that into equal slices.
        sliced = low.withColumn("slice", F.least(F.lit(SLICES - 1), F.floor(
            (F.col("u") - F.col("part")) / F.col("width") * SLICES)).cast("int"))
        sums = sliced.groupBy("source", "slice").agg(
            F.sum("size").alias("words"), F.count("*").alias("rows"), F.first("before").alias("start"))
        until = Window.partitionBy("source").orderBy("slice")
        sums = sums.withColumn("end", F.col("start") + F.sum("words").over(until)).withColumn(
            "start", F.col("end") - F.col("words"))
        joined = sliced.drop("before").join(
            sums.withColumnRenamed("source", "s").withColumnRenamed("slice", "n"),
            F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("n")))
        taken = joined.where("end <= needed").select("row_id")
        drawn = taken if drawn is None else drawn.union(taken)
        low = materialize(joined.where("start < needed and end > needed").select(
            "row_id", "source", "size", "needed", "rank", "u", F.col("start").alias("before"),
            (F.col("part") + F.col("slice") * F.col("width") / SLICES).alias("part"),
            (F.col("width") / SLICES).alias("width"), "rows"), "draw")
        largest, width = low.agg(F.max("rows"), F.min("width")).first()
        if (largest or 0) <= ORDERED_ROWS or width < 1e-12:
            break
        low = low.drop("rows")
    upto = Window.partitionBy("source").orderBy("rank", "row_id").rowsBetween(
        Window.unboundedPreceding, 0)
    last = low.withColumn("end", F.col("before") + F.sum("size").over(upto)).where(
        "end - needed <= needed - (end - size)")
    return drawn.union(last.select("row_id"))


def mix(sized: DataFrame, seed: int = SEED, **how) -> DataFrame:
    """How often the mix takes each document.

    ``sized`` is a written table of ``row_id, source, size, content`` with ``content`` a
    64-bit hash of what tells documents apart; the same content and seed give the same
    draw. Returns ``row_id, size, source_size, target, copies``. Documents of 0 words
    are taken as often as whole copies go and never drawn.
    """
    sources = materialize(_source_table(sized, **how), "mix_sources")
    rows = sized.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    wanted = rows.where("size > 0 and needed > 0").select("row_id", "source", "size", "content", "needed")
    wanted = wanted.join(materialize(_chances(wanted), "mix_chances"), F.col("source").eqNullSafe(F.col("s")))
    # 52 bits of the hash, moved off 0 and 1, where the odds are not defined.
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "content"), 12) + 0.5) / float(1 << 52)
    p = F.greatest(F.lit(1e-12), F.least(F.lit(1 - 1e-12), F.col("rate") * F.sqrt("size")))
    ranked = wanted.where("size <= largest").withColumn("rank", u / (1 - u) / (p / (1 - p)))
    drawn = _draw(ranked.select("row_id", "source", "size", F.col("left").alias("needed"),
                                (F.col("rank") / (1 + F.col("rank"))).alias("u"), "rank"))
    drawn = drawn.union(wanted.where("size > largest").select("row_id"))
    return rows.join(drawn.withColumn("drawn", F.lit(1)), "row_id", "left").select(
        "row_id", "size", "source_size", "target",
        (F.col("whole") + F.coalesce("drawn", F.lit(0))).alias("copies"))


def sized_documents(docs: DataFrame, *columns) -> DataFrame:
    """The rows :func:`mix` needs, from ``row_id, doc_id, source, text`` and ``columns`` beside."""
    return materialize(docs.select(
        "row_id", "source", text_size(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text").alias("content"), *columns), "sized")


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """``docs`` with each row as often as the mix takes it."""
    docs = numbered(docs)
    copies = mix(sized_documents(docs.select("row_id", "doc.doc_id", "doc.source", "doc.text")), **how)
    taken = docs.join(copies.where("copies > 0").select("row_id", "copies"), "row_id")
    return documents_of(taken.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))))


def mixing_job(spark: SparkSession, location: str) -> DataFrame:
    """How many words a mix of the document sources takes from each document."""
    docs = with_row_id(read_table(spark, location, "documents"), "doc_id", "source", "text")
    sized = sized_documents(docs, "doc_id")
    return sized.select("row_id", "doc_id").join(mix(sized), "row_id").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
