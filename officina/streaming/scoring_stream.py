"""Continuous request scoring with Structured Streaming.

Requests arrive as files in a folder. They go through the same validation, scoring and
recommendation as in the batch job. Each micro-batch is parsed once, then routed to the
models that its requests name, and lands in the output table exactly once (see
:mod:`officina.streaming.batches`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.scoring import request_features, score_features, validate_requests
from .batches import finish, folder_stream, read_batches, start_batches


def start_scoring(requests: DataFrame, models: Mapping[str, PipelineModel], output: str,
                  checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Start scoring a stream of requests into the table at ``output``.

    The query processes everything present and stops, or with ``processing_time`` goes on polling.
    """
    features = request_features(validate_requests(requests))
    return start_batches(features, output, checkpoint, lambda batch: score_features(batch, models),
                         processing_time=processing_time)


def score_stream(requests: DataFrame, models: Mapping[str, PipelineModel], output: str,
                 checkpoint: str) -> DataFrame:
    """Score all requests now present in the stream and return the output table.

    Run it again with the same ``output`` and ``checkpoint`` after new files
    arrive to score only those.
    """
    finish(start_scoring(requests, models, output, checkpoint))
    scored = score_features(request_features(validate_requests(requests)), models)
    return read_batches(requests.sparkSession, output, scored.schema)


def score_folder(spark: SparkSession, source: str, models: Mapping[str, PipelineModel], output: str,
                 checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """:func:`score_stream` for the Parquet files of requests in a folder."""
    requests = folder_stream(spark, source, "requetes", max_files_per_trigger=max_files_per_trigger)
    return score_stream(requests, models, output, checkpoint)
