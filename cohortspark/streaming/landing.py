"""Landing tables of a stream: every micro-batch counts once, however often it had to be written."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKS = T.StructType([T.StructField("_batch_id", T.LongType()), T.StructField("_attempt", T.StringType())])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was written there yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch: its rows under a new attempt, then one row that makes the attempt count.

    A crash between the two leaves rows that no reader counts, and the replay writes them anew.
    """
    attempt = uuid.uuid4().hex
    df.withColumns({"_batch_id": F.lit(batch_id).cast("long"), "_attempt": F.lit(attempt)}).write.mode("append").parquet(f"{path}/rows")
    done = df.sparkSession.createDataFrame([(batch_id, attempt)], MARKS)
    done.coalesce(1).write.mode("append").parquet(f"{path}/done")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows that count, with their ``_batch_id``: of each batch, one finished attempt."""
    done = read_or_empty(spark, f"{path}/done", MARKS).groupBy("_batch_id").agg(F.min("_attempt").alias("_attempt"))
    rows = read_or_empty(spark, f"{path}/rows", T.StructType([*schema.fields, *MARKS.fields]))
    return rows.join(done, ["_batch_id", "_attempt"], "left_semi").drop("_attempt")
