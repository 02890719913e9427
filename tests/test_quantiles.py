import math
import random

from cohortspark.operators.quantiles import exact_quantiles


def interpolated(xs, p):
    xs = sorted(xs)
    h = p * (len(xs) - 1)
    lo, hi = math.floor(h), math.ceil(h)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


def test_exact_quantiles_match_interpolation(spark):
    rng = random.Random(7)
    rows = []
    # Small groups, ties, a constant group, a NULL key and a group large enough to use the sketch bracket.
    for i in range(101):
        rows.append(("ramp", float(i)))
    rows += [("pair", 1.0), ("pair", 2.0), ("same", 7.0), ("same", 7.0), ("same", 7.0), (None, 3.0), (None, 5.0)]
    rows += [("big", float(rng.randint(0, 5000))) for _ in range(45_000)]
    rows += [("ramp", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", [0.02, 0.5, 0.98], ["a", "b", "c"], accuracy=10_000).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, xs in groups.items():
        assert got[g].row_count == len(xs)
        for name, p in (("a", 0.02), ("b", 0.5), ("c", 0.98)):
            assert math.isclose(getattr(got[g], name), interpolated(xs, p), rel_tol=1e-12, abs_tol=1e-12), (g, p)


def test_exact_quantiles_without_keys(spark):
    xs = [1.0, 2.0, 3.0, 10.0]
    df = spark.createDataFrame([(x,) for x in xs] + [(None,)], "v double")
    r = exact_quantiles(df, [], "v", [0.25, 0.5, 0.75]).collect()[0]
    assert (r.q0, r.q1, r.q2, r.row_count) == (1.75, 2.5, 4.75, 4)


def test_quantiles_read_a_large_table_once_more_without_a_product(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(60_000).selectExpr("id % 4 as g", "cast(id as double) as v")
        for keys in ([], ["g"]):
            found = exact_quantiles(df, keys, "v", [0.5])
            assert found.count() == (4 if keys else 1)
            plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
            assert "CartesianProduct" not in plan
            assert plan.count(" Range (") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
