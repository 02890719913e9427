"""Declared schemas of the source feeds and a reader that applies them.

Reading with a declared ``StructType`` means a transform's output schema never
depends on what one batch of files happens to hold, and lets the Parquet scan
prune columns and push filters before any row is decoded.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.sources.lookups import read_csv_lookup

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("account_id", _S), ("segment", _S), ("own_industry", _S), ("vendor_industry", _S),
        ("industry_code", _S), ("trade_role", _S), ("territory", _S), ("lead_source", _S),
        ("partners", _S), ("annual_volume", _D), ("annual_fcl_volume", _D), ("annual_air_volume", _D),
        ("annual_lcl_volume", _D), ("reported_shipments", _D), ("reported_teu", _D),
        ("reported_direct_teu", _D), ("modified_ts", _TS),
    ),
    "companies": _schema(("client_id", _L), ("company_name", _S), ("account_id", _S), ("created_ts", _TS)),
    "shipments": _schema(
        ("shipment_id", _L), ("client_id", _L), ("status", _S), ("is_live", _B), ("transport_mode", _S),
        ("origin_port", _S), ("destination_port", _S), ("accepted_ts", _TS), ("loaded_ts", _TS),
    ),
    "balances": _schema(
        ("balance_id", _L), ("shipment_id", _L), ("fully_billed", _B), ("revenue_usd", T.DecimalType(14, 2)),
        ("cost_usd", T.DecimalType(14, 2)), ("net_revenue_usd", T.DecimalType(14, 2)), ("currency", _S),
        ("posted_ts", _TS),
    ),
    "import_bills": _schema(
        ("bill_id", _L), ("line_no", _I), ("bill_number", _S), ("consignee", _S), ("port_of_unlading", _S),
        ("teu", _D), ("estimated_value_usd", T.DecimalType(16, 2)), ("commodity", _S), ("arrival_ts", _TS),
        ("filed_ts", _TS),
    ),
    "matches": _schema(("account_id", _S), ("bill_id", _L), ("is_confirmed", _B), ("match_score", _D)),
    "sector_codes": _schema(("code", _S), ("sector", _S)),
    "vendor_sectors": _schema(("vendor_industry", _S), ("sector", _S)),
    "own_sectors": _schema(("own_industry", _S), ("sector", _S)),
    "carrier_prefixes": _schema(("prefix", _S), ("carrier_name", _S), ("listed_ts", _TS)),
    "territory_buckets": _schema(("territory", _S), ("bucket", _S), ("bucket_order", _I)),
    "lead_buckets": _schema(("lead_source", _S), ("bucket", _S), ("bucket_order", _I)),
}


#: When a row of a growing feed reached the warehouse.
ARRIVED = {"shipments": "loaded_ts", "balances": "posted_ts", "import_bills": "filed_ts"}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a Parquet file or folder named ``name.parquet``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class SourceTables:
    """Lazy access to every source table under one root folder.

    ``tables.shipments`` and ``tables["shipments"]`` both return the table read
    with its declared schema.  Nothing is scanned until an action runs.
    ``csv_lookups`` names headed CSV files to read instead of the tables of the same name.
    With ``known_at`` (a time) the growing feeds hold only what had arrived before it.
    """

    def __init__(self, spark: SparkSession, root: str, csv_lookups: Mapping[str, str] | None = None,
                 known_at: str | None = None):
        self.known_at = known_at
        self.spark = spark
        self.root = root
        self.csv_lookups = dict(csv_lookups or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name in self.csv_lookups:
            rows = read_csv_lookup(self.spark, self.csv_lookups[name])
            return rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name]])
        table = read_table(self.spark, self.root, name)
        if self.known_at is not None and name in ARRIVED:
            return table.where(F.col(ARRIVED[name]) < F.lit(self.known_at).cast("timestamp_ntz"))
        return table

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)
