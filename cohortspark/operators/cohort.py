"""The first-year cohort: anchors, windowed first-year billing and look-back import activity.

Plan shape, with the shuffles it costs:

* anchors: ``min(accepted_ts)`` per client, map-side partial aggregation, so the
  hot client's millions of shipments shrink to one row per task before moving;
* first year: live shipments joined to anchors on client with a closed 365-day
  range predicate (hash join with a residual condition, never a nested loop).
  Anchors are one row per client, so adaptive execution either broadcasts them
  or splits a skewed client partition; repeats are removed by shipment id,
  which also lays the rows out for the balance join on the same key;
* look-back: confirmed matches joined to cohort clients by account, then to
  import lines by bill with a closed range predicate; repeated lines and
  matches are removed on (client, bill, line) inside the bill partitioning;
* totals: partial-then-final aggregation by client and by account.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions import month_start, null_safe_difference, quarter_start, shift_days, string_prefix
from cohortspark.session import written
from cohortspark.sources.lookups import checked_broadcast

COHORT_START = "2017-01-01 00:00:00"
HORIZON_DAYS = 365

ACCOUNT_ATTRIBUTES = [
    "segment", "own_industry", "vendor_industry", "industry_code", "trade_role", "territory",
    "lead_source", "partners",
]
DECLARED_VOLUMES = [
    "annual_volume", "annual_fcl_volume", "annual_air_volume", "annual_lcl_volume",
    "reported_shipments", "reported_teu",
]
COHORT_COLUMNS = [
    "client_id", "company_name", "account_id", *ACCOUNT_ATTRIBUTES, *DECLARED_VOLUMES,
    "reported_indirect_teu", "anchor_ts", "anchor_month", "anchor_quarter", "shipment_count",
    "net_revenue", "revenue", "cost", "prior_teu", "prior_indirect_teu", "prior_indirect_share",
    "prior_value",
]


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def client_anchors(companies: DataFrame, shipments: DataFrame) -> DataFrame:
    """(client_id, anchor_ts): each known client's earliest non-null shipment acceptance.

    All statuses count.  Shipments of clients missing from ``companies`` are
    ignored; repeated shipment rows cannot change a minimum.
    """
    firsts = (
        shipments.where(F.col("accepted_ts").isNotNull())
        .groupBy("client_id")
        .agg(F.min("accepted_ts").alias("anchor_ts"))
    )
    return firsts.join(companies.select("client_id"), "client_id", "left_semi")


def with_cohort_flag(anchors: DataFrame, start: str = COHORT_START) -> DataFrame:
    """Adds ``in_cohort``: the anchor is on or after ``start``."""
    return anchors.withColumn("in_cohort", F.col("anchor_ts") >= _ts(start))


def cohort_anchors(companies: DataFrame, shipments: DataFrame, start: str = COHORT_START) -> DataFrame:
    """Anchors of clients first active on or after ``start``."""
    return client_anchors(companies, shipments).where(F.col("anchor_ts") >= _ts(start))


def live_shipments(shipments: DataFrame) -> DataFrame:
    """One row per shipment flagged live; a NULL flag is not live and status is not consulted."""
    return (
        shipments.where(F.col("is_live"))
        .select("shipment_id", "client_id", "status", "accepted_ts")
        .dropDuplicates(["shipment_id"])
    )


def first_year_shipments(anchors: DataFrame, shipments: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """(client_id, shipment_id, anchor_ts, accepted_ts) of live shipments in [anchor, anchor + days].

    Both ends are closed and the time of day is kept.  The output is
    partitioned by shipment id, ready for the balance join.  The anchors, one
    row per client, are written first: only then can Spark split the join
    where one client has a large share of all shipments.
    """
    live = shipments.where(F.col("is_live") & F.col("accepted_ts").isNotNull()).select(
        "shipment_id", "client_id", "accepted_ts"
    )
    a = written(anchors.select("client_id", "anchor_ts"), "anchors")
    joined = live.join(
        a,
        (live["client_id"] == a["client_id"])
        & live["accepted_ts"].between(a["anchor_ts"], shift_days(a["anchor_ts"], days)),
    ).select(live["client_id"], live["shipment_id"], a["anchor_ts"], live["accepted_ts"])
    return joined.dropDuplicates(["shipment_id"])


def first_year_billing(first_year: DataFrame, balances: DataFrame) -> DataFrame:
    """Per client: joined balance rows and fully billed net revenue, revenue and cost.

    Every balance row of a first-year shipment counts once in ``balance_rows``;
    the sums take only ``fully_billed`` rows and are NULL when there is none.
    """
    b = balances.select("shipment_id", "fully_billed", "net_revenue_usd", "revenue_usd", "cost_usd")
    joined = first_year.join(b, "shipment_id")
    billed = F.coalesce(F.col("fully_billed"), F.lit(False))
    return joined.groupBy("client_id", "anchor_ts").agg(
        F.count(F.lit(1)).alias("balance_rows"),
        F.sum(F.when(billed, F.col("net_revenue_usd"))).alias("net_revenue"),
        F.sum(F.when(billed, F.col("revenue_usd"))).alias("revenue"),
        F.sum(F.when(billed, F.col("cost_usd"))).alias("cost"),
    )


def confirmed_bridge(matches: DataFrame) -> DataFrame:
    """One row per confirmed (account_id, bill_id) pair with its best confirmed score."""
    return (
        matches.where(F.col("is_confirmed"))
        .groupBy("account_id", "bill_id")
        .agg(F.max("match_score").alias("best_score"))
    )


def lookback_import_lines(
    clients: DataFrame, matches: DataFrame, import_bills: DataFrame, days: int = HORIZON_DAYS
) -> DataFrame:
    """Import lines matched to a client's account, arriving in [anchor - days, anchor].

    ``clients`` holds (client_id, account_id, anchor_ts).  One row per
    (client_id, bill_id, line_no): repeated lines and repeated matches give one
    row; lines without an arrival day never qualify.
    """
    c = clients.select("client_id", "account_id", "anchor_ts").where(F.col("account_id").isNotNull())
    bridge = matches.where(F.col("is_confirmed")).select("account_id", "bill_id")
    client_bills = c.join(bridge, "account_id")
    lines = import_bills.where(F.col("arrival_ts").isNotNull()).select(
        "bill_id", "line_no", "bill_number", "teu", "estimated_value_usd", "arrival_ts"
    )
    joined = client_bills.join(
        lines,
        (client_bills["bill_id"] == lines["bill_id"])
        & lines["arrival_ts"].between(shift_days(client_bills["anchor_ts"], -days), client_bills["anchor_ts"]),
    ).select(
        client_bills["client_id"], client_bills["account_id"], client_bills["bill_id"], lines["line_no"],
        lines["bill_number"], lines["teu"], lines["estimated_value_usd"], lines["arrival_ts"],
    )
    # Repeated lines and matches are exact copies, so a distinct over the projected
    # columns keeps one row per (client, bill, line) with a hash aggregate.
    return joined.distinct()


def lookback_import_totals(lines: DataFrame, carrier_prefixes: DataFrame) -> DataFrame:
    """Per account: line count, total TEU, forwarder TEU and share, declared value.

    A line counts as forwarder (indirect) volume when its bill number is present
    and its first four characters, compared exactly, are no carrier prefix.
    Missing TEU and value count as 0; the share is 0 when the total is 0.
    """
    prefixes = checked_broadcast(carrier_prefixes.select(F.col("prefix").alias("carrier_prefix")).distinct())
    tagged = lines.join(prefixes, string_prefix("bill_number", 4) == F.col("carrier_prefix"), "left")
    teu = F.coalesce(F.col("teu"), F.lit(0.0))
    indirect = F.col("bill_number").isNotNull() & F.col("carrier_prefix").isNull()
    totals = tagged.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(teu).alias("total_teu"),
        F.sum(F.when(indirect, teu).otherwise(F.lit(0.0))).alias("indirect_teu"),
        F.sum(F.coalesce(F.col("estimated_value_usd"), F.lit(0).cast("decimal(16,2)"))).alias("total_value"),
    )
    return totals.select(
        "account_id", "line_count", "total_teu", "indirect_teu",
        F.coalesce(F.try_divide(F.col("indirect_teu"), F.col("total_teu")), F.lit(0.0)).alias("indirect_share"),
        "total_value",
    )


def reported_indirect_teu(accounts: DataFrame) -> DataFrame:
    """Per account: third-party TEU not in shipper-owned containers (may be negative)."""
    return accounts.select(
        "account_id", null_safe_difference("reported_teu", "reported_direct_teu").alias("reported_indirect_teu")
    )


def cohort_base(companies: DataFrame, accounts: DataFrame, shipments: DataFrame, balances: DataFrame,
                start: str = COHORT_START, days: int = HORIZON_DAYS) -> DataFrame:
    """The cohort's clients with their CRM attributes and first-year billing, without import activity."""
    anchors = cohort_anchors(companies, shipments, start)
    billing = first_year_billing(first_year_shipments(anchors, shipments, days), balances)
    acct = accounts.select("account_id", *ACCOUNT_ATTRIBUTES, *DECLARED_VOLUMES, "reported_direct_teu")
    return billing.join(companies.select("client_id", "company_name", "account_id"), "client_id").join(
        acct, "account_id")


def cohort_table(
    companies: DataFrame,
    accounts: DataFrame,
    shipments: DataFrame,
    balances: DataFrame,
    matches: DataFrame,
    import_bills: DataFrame,
    carrier_prefixes: DataFrame,
    start: str = COHORT_START,
    days: int = HORIZON_DAYS,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """One row per client first active since ``start`` with a CRM account and first-year billing.

    CRM attributes are copied from the account; first-year count and money come
    from :func:`first_year_billing`; look-back import totals are summed per
    account over the windows of all its cohort clients and given to each of them
    (NULL when the account has no matched line).

    The per-client base feeds both the output and the look-back's client list;
    ``materialize`` (for example a reliable checkpoint) stops the first-year
    joins from running twice.
    """
    base = cohort_base(companies, accounts, shipments, balances, start, days)
    if materialize is not None:
        base = materialize(base)
    lookback = lookback_import_totals(
        lookback_import_lines(base.select("client_id", "account_id", "anchor_ts"), matches, import_bills, days),
        carrier_prefixes,
    ).select(
        "account_id",
        F.col("total_teu").alias("prior_teu"),
        F.col("indirect_teu").alias("prior_indirect_teu"),
        F.col("indirect_share").alias("prior_indirect_share"),
        F.col("total_value").alias("prior_value"),
    )
    out = base.join(lookback, "account_id", "left")
    return out.select(
        "client_id", "company_name", "account_id", *ACCOUNT_ATTRIBUTES, *DECLARED_VOLUMES,
        null_safe_difference("reported_teu", "reported_direct_teu").alias("reported_indirect_teu"),
        "anchor_ts",
        month_start("anchor_ts").alias("anchor_month"),
        quarter_start("anchor_ts").alias("anchor_quarter"),
        F.col("balance_rows").alias("shipment_count"),
        "net_revenue", "revenue", "cost",
        "prior_teu", "prior_indirect_teu", "prior_indirect_share", "prior_value",
    )
