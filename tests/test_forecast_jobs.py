import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F
from cohortspark.operators import clean as K
from cohortspark.operators.drift import stability_index
from cohortspark.plans import cleaning_jobs
from cohortspark.sources import SourceTables


def direct_psi(old, new, number):
    missing = lambda v: v is None or v != v
    if number:
        known = sorted(v for v in old if not missing(v))
        if not known:
            return None
        cuts = [min(v for v in known if sum(w <= v for w in known) * 10 >= i * len(known)) for i in range(1, 10)]
        place = lambda v: -1 if missing(v) else sum(c < v for c in cuts)
        bins = range(-1, 10)
    else:
        place = lambda v: v
        bins = {*old, *new, None}
    share = lambda rows, b: (sum(place(v) == b for v in rows) + 0.5) / (len(rows) + 0.5 * len(bins))
    return sum((share(new, b) - share(old, b)) * math.log(share(new, b) / share(old, b)) for b in bins)


@pytest.mark.parametrize("new_rows", [90, 0])
def test_drift_equals_direct_counting(spark, new_rows):
    random.seed(4)
    draw = lambda n: [(random.choice([None, math.nan, *map(float, range(15))]), random.gauss(0, 1), None if n == 300 else 1.0, random.choice(["a", "b", None]), "x")
                      for _ in range(n)]
    old, new = draw(300), draw(new_rows)
    frame = spark.createDataFrame([(False, *r) for r in old] + [(True, *r) for r in new], "fresh boolean, ties double, even double, absent double, s string, same string")
    found = {r.feature: r.psi for r in stability_index(frame, F.col("fresh"), ["ties", "even", "absent"], ["s", "same"]).collect()}
    assert set(found) == {"ties", "even", "absent", "s", "same"}
    for k, name in enumerate(["ties", "even", "absent", "s", "same"]):
        expected = direct_psi([r[k] for r in old], [r[k] for r in new], k < 3)
        assert found[name] == pytest.approx(expected) if expected is not None else found[name] is None


def test_training_rows_of_many_dates_equal_those_of_each(spark, root):
    t = SourceTables(spark, root)
    cohort, lookups = cleaning_jobs.checkpointed_cohort(t), cleaning_jobs.lookups_of(t)
    dates = ["2019-07-01 00:00:00", K.AS_OF]
    days = spark.createDataFrame([(d,) for d in dates], "d string").select(F.col("d").cast("timestamp_ntz").alias("as_of"))
    together = K.clean_at_dates(cohort, lookups, days)
    for date in dates:
        alone = K.clean_cohort(cohort, lookups, date)
        same_date = together.where(F.col("as_of") == F.lit(date).cast("timestamp_ntz")).drop("as_of")
        assert alone.count() > 0 and alone.columns == same_date.columns
        assert alone.exceptAll(same_date).count() == same_date.exceptAll(alone).count() == 0


PROSPECTS = """
WITH bills AS (SELECT DISTINCT bill_id, line_no, teu, estimated_value_usd, arrival_ts FROM import_bills),
pairs AS (SELECT DISTINCT account_id, bill_id FROM matches WHERE is_confirmed)
SELECT a.account_id, sum(CASE WHEN b.bill_id IS NOT NULL THEN coalesce(b.teu, 0) END), sum(CASE WHEN b.bill_id IS NOT NULL THEN coalesce(b.estimated_value_usd, 0) END)
FROM accounts a LEFT JOIN pairs p ON p.account_id = a.account_id
LEFT JOIN bills b ON b.bill_id = p.bill_id AND b.arrival_ts BETWEEN TIMESTAMP '2021-01-01' - INTERVAL 365 DAY AND TIMESTAMP '2021-01-01'
WHERE a.account_id NOT IN (SELECT c.account_id FROM companies c JOIN shipments s USING (client_id) WHERE s.accepted_ts IS NOT NULL AND c.account_id IS NOT NULL)
GROUP BY a.account_id
"""
