import pytest

from cohortspark.plans import cleaning_jobs as J
from tests.oracle import assert_same_rows

JOBS = [
    "sector_assignment",
    "vendor_label_translation",
    "territory_bucketing",
    "lead_source_bucketing",
    "partner_flags",
    "trade_role_flags",
    "segment_encoding",
    "maturity_filter",
    "segment_revenue_quantiles",
    "segment_outlier_trim",
    "positive_money_filter",
    "distinct_segments",
    "lookup_validation",
    "clean_modelling_table",
]


def test_stage_counts_follow_the_steps(spark, root):
    counts = J.cleaning_stage_counts(spark, root).orderBy("step_no").collect()
    assert counts[0].step == "cohort"
    assert counts[-1].rows == J.clean_modelling_table(spark, root).count()
    rows = [r.rows for r in counts]
    assert rows == sorted(rows, reverse=True)
    assert counts[-1].columns == 26


def test_approx_quantiles_within_rank_tolerance(spark, root):
    exact = {r.segment: r for r in J.segment_revenue_quantiles(spark, root).collect()}
    cohort = J._cohort(spark, root).where("segment is not null and net_revenue is not null")
    values = {}
    for r in cohort.select("segment", "net_revenue").collect():
        values.setdefault(r.segment, []).append(float(r.net_revenue))
    for r in J.approx_segment_quantiles(spark, root).collect():
        xs = sorted(values[r.segment])
        n = len(xs)
        assert r.row_count == exact[r.segment].row_count == n
        for p, q in ((0.02, r.q02), (0.98, r.q98)):
            ranks = [i for i, x in enumerate(xs) if x == q]
            assert ranks, "the sketch returns a value of the group"
            assert min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1
