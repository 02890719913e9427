"""Session helpers: building a session and finding a reliable checkpoint folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cohortspark",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with adaptive execution and skew-join handling switched on."""
    return (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session without
    one gets a fresh folder of its own; on a cluster a missing setting is an
    error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortspark-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return the cut frame.

    Used before a table is read many times (model search), so a lost executor
    re-reads the checkpoint instead of replaying the whole cohort plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that does not exist yet, in the application's checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as compressed Parquet and read back, so that later steps read it and never redo it.

    Unlike a checkpoint the result has no partitioning of its own.  A join then shuffles both of
    its sides, which is what adaptive execution needs to split a very frequent key.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def lasting_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, shared by all applications that name it."""
    return checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]


def lasting_folder(spark: SparkSession, name: str, root: str) -> str:
    """Where later applications find what was made of the tables under ``root``; other tables have another folder."""
    return f"{lasting_dir(spark)}/{name}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


_REMEMBERED: dict[tuple, object] = {}


def remember(spark: SparkSession, key: tuple, build):
    """The result of ``build()`` for ``key``, built once per Spark application.

    Jobs use it for checkpointed intermediate tables (the cohort, the modelling
    table, a search run) that several reports of one application read.
    """
    k = (spark.sparkContext.applicationId, *key)
    if k not in _REMEMBERED:
        _REMEMBERED[k] = build()
    return _REMEMBERED[k]


def forget_remembered() -> None:
    """Drop every remembered result, so the next job rebuilds from the source tables."""
    _REMEMBERED.clear()
