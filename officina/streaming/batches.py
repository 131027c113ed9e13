"""Tables that a stream fills one micro-batch at a time, each batch exactly once.

Every attempt to write a batch has a folder of its own. Readers see only folders that were
written to the end, and a batch that has one is not written again. So when a stream stops
between writing a batch and noting it in its checkpoint, the retry changes nothing, and what an
interrupted attempt left behind is never read. A table belongs to one checkpoint, which
numbers its batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..sources.schemas import SCHEMAS
from ..sources.store import finished_folders, is_folder
from ..sources.tables import table_path


def table_stream(spark: SparkSession, location: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table ``name`` under ``location``, one file or a folder of files, as a stream."""
    table = table_path(location, name)
    if is_folder(spark, table):
        return folder_stream(spark, table, name, max_files_per_trigger=max_files_per_trigger)
    return folder_stream(spark, location, name, f"{name}.parquet", max_files_per_trigger)


def folder_stream(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files that arrive in ``folder``, with the columns of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_batches(rows: DataFrame, output: str, checkpoint: str,
                  work: Callable[[DataFrame], DataFrame] = lambda batch: batch,
                  output_mode: str = "append", processing_time: str | None = None) -> StreamingQuery:
    """Start writing ``work(batch)`` of every micro-batch of ``rows`` to the table at ``output``.

    A batch is kept while it is worked on, so it is read and parsed once however often ``work``
    uses it. The query takes everything present and stops, or with ``processing_time``
    goes on polling.
    """
    def write(batch: DataFrame, number: int) -> None:
        folder = f"{output.rstrip('/')}/batch-{number:012d}"
        if finished_folders(batch.sparkSession, f"{folder}-*"):
            return
        batch = batch.persist()
        try:
            work(batch).write.parquet(f"{folder}-{uuid.uuid4().hex}")
        finally:
            batch.unpersist()

    writer = rows.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.foreachBatch(write).start()


def finish(query: StreamingQuery) -> None:
    """Wait until a query stops, and raise what made it fail."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """All rows that whole batches have written to ``output``."""
    folders = finished_folders(spark, f"{output.rstrip('/')}/batch-*")
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
