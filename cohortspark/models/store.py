"""The model archive: timestamped versions of a fitted candidate, and an index to find them.

A version folder holds ``meta`` (JSON: candidate, preprocessing, and linear
coefficients, mean or trees).  Every save appends one row to ``_versions`` (a Parquet table), so
the newest version is found with a query rather than a file listing.
Version names carry no colons, which Hadoop paths do not accept.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.features.preprocess import Preprocessor
from cohortspark.models import linear as L
from cohortspark.models import trees as TR
from cohortspark.models.search import Candidate, FittedCandidate


def version_name(prefix: str, now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now()
    return f"{prefix}{now.strftime('%Y-%m-%dT%H-%M-%S-%f')}"


def save_model(spark: SparkSession, fitted: FittedCandidate, root: str, prefix: str = "model_") -> DataFrame:
    """Write ``fitted`` as a new version under ``root``; returns its index row."""
    name = version_name(prefix)
    path = f"{root.rstrip('/')}/{name}"
    meta = {
        "candidate": asdict(fitted.candidate),
        "preprocessor": json.loads(fitted.pre.to_json()),
        "linear": asdict(fitted.linear) if fitted.linear else None,
        "mean": fitted.mean,
        "trees": fitted.trees.as_dict() if fitted.trees else None,
    }
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("errorifexists").text(
        f"{path}/meta")
    row = spark.createDataFrame(
        [(name, path, fitted.candidate.candidate_id, fitted.candidate.regressor, fitted.candidate.params)],
        "version string, path string, candidate_id int, regressor string, params map<string,string>",
    ).withColumn("saved_at", F.current_timestamp())
    row.write.mode("append").parquet(f"{root.rstrip('/')}/_versions")
    return row


def versions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/_versions")


def load_model(spark: SparkSession, root: str, version: str | None = None) -> FittedCandidate:
    """Load the named version, or the newest one when no name is given."""
    try:
        idx = versions(spark, root)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no model archive under {root}") from None
    if version is not None:
        idx = idx.where(F.col("version") == version)
    found = idx.orderBy(F.desc("saved_at"), F.desc("version")).limit(1).collect()
    if not found:
        raise FileNotFoundError(f"no model version {version or ''} under {root}")
    path = found[0].path
    meta = json.loads(spark.read.text(f"{path}/meta").collect()[0][0])
    cand = Candidate(**meta["candidate"])
    pre = Preprocessor.from_json(json.dumps(meta["preprocessor"]))
    fitted = FittedCandidate(cand, pre, mean=meta["mean"])
    if meta["linear"]:
        fitted.linear = L.LinearFit(**meta["linear"])
    if meta["trees"]:
        fitted.trees = TR.Ensemble.from_dict(meta["trees"])
    return fitted
