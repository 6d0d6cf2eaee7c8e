"""Shared pieces of the streaming jobs: file sources and a run-to-completion helper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def file_stream(spark: SparkSession, folder: str, schema: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, read with a declared schema.

    Files are picked up once each; the stream's checkpoint remembers which.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``availableNow`` has processed everything landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
