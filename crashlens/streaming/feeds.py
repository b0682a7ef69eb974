"""File feeds of the extract tables for Structured Streaming.

A feed is a folder that receives Parquet files of one table over time. ``pattern`` selects that
table's files when several tables share a folder. The schema is fixed, so no file is read to infer
it, and each new file is picked up exactly once per checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crashlens import schema


def table_feed(
    spark: SparkSession,
    folder: str,
    table: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``table`` arriving in ``folder``."""
    reader = spark.readStream.schema(schema.SCHEMAS[table]).option("pathGlobFilter", pattern or "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start(writer: DataStreamWriter, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start a query with its checkpoint; ``once`` processes what is available now, then stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
