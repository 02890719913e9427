"""Ingest customs import lines as a stream into a line table without repeats.

Lines arrive in filing order, late filings included, and are never too late.
Exact repeats share (bill_id, line_no).  Each micro-batch drops its own repeats
and appends only keys that the table does not hold yet, so the stream needs no
state of its own, and a batch replayed after a failure adds just the lines that
the first attempt did not get to write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortspark.sources.tables import SCHEMAS
from cohortspark.streaming.landing import read_or_empty

LINE_COLUMNS = ["bill_id", "line_no", "bill_number", "consignee", "port_of_unlading", "teu",
                "estimated_value_usd", "commodity", "arrival_ts", "filed_ts"]
KEY = ["bill_id", "line_no"]


def read_import_lines_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """A stream of import lines from Parquet files landing in ``source``."""
    reader = spark.readStream.schema(SCHEMAS["import_bills"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _append_new(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(KEY)
        existing = read_or_empty(spark, table_path, SCHEMAS["import_bills"]).select(*KEY)
        fresh = fresh.join(existing, KEY, "left_anti")
        fresh.write.mode("append").parquet(table_path)
    return write


def start_import_line_ingest(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                             max_files: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it processes what has landed and stops."""
    stream = read_import_lines_stream(spark, source, max_files).select(*LINE_COLUMNS)
    writer = stream.writeStream.foreachBatch(_append_new(table_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
