"""Running a SQL statement kept in a file over the source tables registered as views.

Teams that keep a query as SQL can run it unchanged: the tables are registered
under their own names with their declared schemas, so Catalyst still prunes
columns and pushes filters into the Parquet scans.  Values are bound through
named parameter markers (``:name``), never pasted into the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortspark.sources.tables import SCHEMAS, read_table


def register_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> list[str]:
    """Register each source table under ``root`` as a temporary view named after it; returns the names."""
    registered = []
    for name in names if names is not None else SCHEMAS:
        read_table(spark, root, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered


def read_statement(spark: SparkSession, path: str) -> str:
    """The text of the SQL file at ``path`` (any file system Spark can read), without a trailing ``;``."""
    text = spark.read.text(path, wholetext=True).first()[0]
    return text.strip().rstrip(";").strip()


def sql_file_source(spark: SparkSession, path: str, args: Mapping[str, object] | None = None,
                    root: str | None = None) -> DataFrame:
    """The result of the single statement in the file at ``path``.

    With ``root``, the source tables under it are registered first.  ``args``
    binds the statement's ``:name`` markers.
    """
    if root is not None:
        register_tables(spark, root)
    return spark.sql(read_statement(spark, path), args=dict(args) if args else None)
