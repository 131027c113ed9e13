"""Writing the network tables and exporting result tables.

Facts are laid out by year and month of their date, so a job reading a period
prunes whole folders. Every write replaces what the target held before: a rerun
gives the same tables, never appended copies.

CSV files keep text exactly: spaces, empty strings, quotes and line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import DEFAULT_STATUT, SCHEMAS
from .tables import CSV_OPTIONS, Tables

# Fact tables and the date that lays them out.
FACT_DATES = {"ventes": "date_vente", "approvisionnement": "date_livraison"}


def typed(df: DataFrame, name: str) -> DataFrame:
    """Cast a frame to the declared schema of table ``name`` (columns in order).

    In deliveries an absent or null status becomes the default, ``livré``.
    """
    schema = SCHEMAS[name]
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            col = F.col(field.name).cast(field.dataType)
        else:
            col = F.lit(None).cast(field.dataType)
        if name == "approvisionnement" and field.name == "statut":
            col = F.coalesce(col, F.lit(DEFAULT_STATUT))
        cols.append(col.alias(field.name))
    return df.select(*cols)


# Files per month and fact at most, each written by one task.
FILES_PER_MONTH = 8
# A file with line breaks in texts cannot be split, so files are kept to this many rows.
CSV_FILE_ROWS = 1_000_000


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, in whatever store it lies."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def with_period(df: DataFrame, name: str) -> DataFrame:
    """Add ``annee`` and ``mois`` of a fact's date, its layout columns."""
    date = FACT_DATES[name]
    return df.withColumns({"annee": F.year(date), "mois": F.month(date)})


def write_table(df: DataFrame, name: str, location: str, mode: str = "overwrite") -> str:
    """Write one table as Parquet under ``location/name``; facts by year and month."""
    path = f"{location.rstrip('/')}/{name}"
    out = typed(df, name)
    if name in FACT_DATES:
        part = F.pmod(F.xxhash64(*out.columns), F.lit(FILES_PER_MONTH))
        out = with_period(out, name).repartition("annee", "mois", part)
        writer = out.write.partitionBy("annee", "mois")
    else:
        writer = out.write
    writer.mode(mode).parquet(path)
    return path


def write_tables(tables: Tables, location: str, names=tuple(SCHEMAS)) -> dict[str, str]:
    """Write the given tables under ``location``, replacing earlier copies."""
    return {name: write_table(tables[name], name, location) for name in names}


def read_stored(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table written by :func:`write_table` with its declared columns."""
    df = spark.read.parquet(f"{location.rstrip('/')}/{name}")
    return df.select(*SCHEMAS[name].fieldNames())


def _versions(spark: SparkSession, home: str) -> list[int]:
    place = spark._jvm.org.apache.hadoop.fs.Path(home)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []
    return sorted(int(n[1:]) for n in names if n[:1] == "v" and n[1:].isdigit())


def next_version(spark: SparkSession, home: str) -> str:
    """The folder for a new version of the tables stored at ``home``."""
    return f"{home}/v{max(_versions(spark, home), default=0) + 1}"


def latest_version(spark: SparkSession, home: str, last: str = list(SCHEMAS)[-1]) -> str:
    """The newest version at ``home`` whose ``last`` table was written to the end.

    Earlier versions stay until their owner removes them, so running readers keep theirs.
    """
    for version in reversed(_versions(spark, home)):
        if finished_folders(spark, f"{home}/v{version}/{last}"):
            return f"{home}/v{version}"
    raise FileNotFoundError(f"no stored tables at {home}")


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that match ``pattern`` and whose table was written to the end, by name."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(mark.getPath().getParent().toString() for mark in found)


def export_table(df: DataFrame, path: str, fmt: str = "csv", compression: str = "none") -> None:
    """Write a result table as a CSV folder with a header line, or as Parquet.

    ``compression`` is the codec of the CSV files, such as ``gzip`` for large tables.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).option("maxRecordsPerFile", CSV_FILE_ROWS).csv(
            path, compression=compression)
    else:
        writer.format(fmt).save(path)


def read_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV folder written by :func:`export_table`, every text as it was."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", True).csv(path)
