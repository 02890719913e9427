import datetime as dt

import pytest

from cohortspark.plans import cohort_jobs
from cohortspark.sources.tables import SCHEMAS
from tests.oracle import assert_same_rows


def test_a_late_shipment_moves_the_anchor(spark, tmp_path):
    day = dt.datetime
    tables = {
        "companies": [(1, "made up", "A", day(2018, 1, 1))],
        "accounts": [("A", *[None] * 15, day(2018, 1, 1))],
        "shipments": [(i, 1, "live", True, "air", "X", "Y", accepted, loaded) for i, accepted, loaded in (
            (10, day(2019, 5, 1), day(2019, 5, 2)), (11, day(2018, 2, 1), day(2020, 11, 1)))],
        "balances": [(100 + i, i, True, None, None, None, "USD", day(2019, 6, 1)) for i in (10, 11)],
        "matches": [], "import_bills": [], "carrier_prefixes": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    [row] = cohort_jobs.cohort_restatement(spark, str(tmp_path), out_root=str(tmp_path / "out")).collect()
    assert (row.change, row.anchor_before, row.anchor_after) == ("changed", day(2019, 5, 1), day(2018, 2, 1))
