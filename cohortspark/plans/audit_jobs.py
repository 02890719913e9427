"""Audit jobs for the people who keep the inputs right: lookup gaps, revenue build-up, import matches."""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.functions import quarter_start, string_prefix, whole_days_between
from cohortspark.operators import clean as K
from cohortspark.operators import cohort as C
from cohortspark.session import written
from cohortspark.sources import SourceTables, checked_broadcast

MONEY = "decimal(24,2)"

#: Legal forms that may end a company's name without telling companies apart.
LEGAL_FORMS = {"inc", "llc", "ltd", "corp", "co", "gmbh", "sa", "pty"}


def unmapped_labels(spark: SparkSession, root: str, csv_lookups: Mapping[str, str] | None = None) -> DataFrame:
    """Account labels that no lookup lists, with their accounts and first-year revenue.

    ``csv_lookups`` names headed CSV files to read instead of the lookup tables of the same name.
    """
    t = SourceTables(spark, root, csv_lookups)
    labels = {
        "industry_code": (string_prefix("industry_code", 2), t.sector_codes.select("code")),
        "vendor_industry": (F.col("vendor_industry"), t.vendor_sectors.select("vendor_industry")),
        "own_industry": (F.col("own_industry"), t.own_sectors.select("own_industry")),
        "territory": (F.col("territory"), t.territory_buckets.select("territory")),
        "lead_source": (F.col("lead_source"), t.lead_buckets.select("lead_source")),
    }
    known = None
    for field, (_, keys) in labels.items():
        part = keys.toDF("label").select(F.lit(field).alias("field"), "label").distinct()
        known = part if known is None else known.unionByName(part)
    billing = C.first_year_billing(
        C.first_year_shipments(C.cohort_anchors(t.companies, t.shipments), t.shipments), t.balances)
    revenue = billing.join(t.companies.select("client_id", "account_id"), "client_id").groupBy("account_id").agg(
        F.sum("revenue").alias("revenue"))
    held = F.array(*[F.struct(F.lit(field).alias("field"), label.alias("label")) for field, (label, _) in labels.items()])
    unlisted = t.accounts.select("account_id", F.inline(held)).where(F.col("label").isNotNull()).join(
        checked_broadcast(known), ["field", "label"], "left_anti")
    return unlisted.join(revenue, "account_id", "left").groupBy("field", "label").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))


def cohort_revenue_curves(spark: SparkSession, root: str, as_of: str = K.AS_OF) -> DataFrame:
    """How first-year revenue builds up in 30-day months for the clients of each anchor quarter.

    Every quarter has a row for each month that was over for all its clients by ``as_of``, also
    where nothing was shipped.  Month 12 holds only the last days of the year.
    """
    t = SourceTables(spark, root)
    first_year = C.first_year_shipments(C.cohort_anchors(t.companies, t.shipments), t.shipments)
    lines = first_year.join(t.balances.select("shipment_id", "fully_billed", "revenue_usd"), "shipment_id")
    month = F.floor(whole_days_between("anchor_ts", "accepted_ts") / 30).cast("int")
    client_months = lines.groupBy("client_id", quarter_start("anchor_ts").alias("anchor_quarter"), month.alias("month_no")).agg(
        F.sum(F.when(F.col("fully_billed"), F.col("revenue_usd"))).alias("revenue"))
    with_account = t.companies.join(t.accounts, "account_id", "left_semi").select("client_id")
    client_months = written(client_months.join(with_account, "client_id", "left_semi"), "client-months")

    shipped = client_months.groupBy("anchor_quarter", "month_no").agg(
        F.count(F.lit(1)).alias("active_clients"), F.sum("revenue").alias("revenue"))
    months = client_months.groupBy("anchor_quarter").agg(F.count_distinct("client_id").alias("clients")).withColumn(
        "month_no", F.explode(F.sequence(F.lit(0), F.lit(12))))
    days = F.least((F.col("month_no") + 1) * 30, F.lit(C.HORIZON_DAYS))
    over = F.col("anchor_quarter") + F.expr("interval 3 months") + F.make_dt_interval(days)
    so_far = Window.partitionBy("anchor_quarter").orderBy("month_no")  # thirteen rows each
    filled = months.where(over <= F.lit(as_of).cast("timestamp_ntz")).join(shipped, ["anchor_quarter", "month_no"], "left").select(
        "anchor_quarter", "month_no", "clients", F.coalesce("active_clients", F.lit(0)).cast("long").alias("active_clients"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))
    return filled.withColumn("cumulative_revenue", F.sum("revenue").over(so_far).cast(MONEY))


def company_name_form(name: str) -> str:
    """A company name without what varies between sources: care-of part, case, accents, punctuation, legal form."""
    kept = re.split(" c/o ", name, maxsplit=1, flags=re.IGNORECASE)[0].lower()
    plain = "".join(c for c in unicodedata.normalize("NFD", kept) if c.isspace() or unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")
    words = plain.split()
    while words and words[-1] in LEGAL_FORMS:
        words.pop()
    return " ".join(words)


def import_match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the import bills that are its own by consignee name, by confirmed match, and by both.

    Bills are counted once per name, and an account adds up the counts of its names.  So no account is
    paired with the bills of a name, of which both can be very many.  What a bill with several consignees
    adds too often, to accounts with several of their names, is taken off again.
    """
    @F.pandas_udf("string")
    def form(names: pd.Series) -> pd.Series:
        return names.map(functools.cache(company_name_form), na_action="ignore")

    t = SourceTables(spark, root)
    account_forms = t.companies.where(F.col("account_id").isNotNull()).select("account_id", form("company_name").alias("form")).where("form != ''")
    names = written(account_forms.distinct(), "account-names")
    bills = written(t.import_bills.select("bill_id", "consignee").distinct().select(
        "bill_id", form("consignee").alias("form")).where("form != ''").distinct(), "bill-names")

    by_name = names.join(bills.groupBy("form").agg(F.count(F.lit(1)).alias("bills")), "form").select("account_id", "bills")
    again = counted_again(names, bills).select("account_id", (-F.col("bills")).alias("bills"))
    named = by_name.unionByName(again).groupBy("account_id").agg(F.sum("bills").alias("name_bills"))

    by_match = t.matches.where("is_confirmed").select("account_id", "bill_id").distinct()
    both = by_match.join(bills, "bill_id").join(names, ["account_id", "form"], "left_semi").select("account_id", "bill_id").distinct()
    matched = by_match.groupBy("account_id").agg(F.count(F.lit(1)).alias("match_bills")).join(
        both.groupBy("account_id").agg(F.count(F.lit(1)).alias("both_bills")), "account_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("name_bills", "match_bills", "both_bills")]
    return named.join(matched, "account_id", "full").join(t.accounts, "account_id", "left_semi").select("account_id", *counts)


def counted_again(names: DataFrame, bills: DataFrame) -> DataFrame:
    """``account_id, bills``: for each name but the first that an account shares with the same bills, the number of these bills.

    ``names`` (``account_id, form``) and ``bills`` (``bill_id, form``) have distinct rows.
    """
    def pairs(rows: DataFrame, key: str) -> DataFrame:
        return rows.join(rows.select(key, F.col("form").alias("later")), key).where("form < later")

    several = bills.groupBy("bill_id").agg(F.sort_array(F.collect_set("form")).alias("forms")).where(F.size("forms") > 1)
    alike = several.groupBy("forms").agg(F.count(F.lit(1)).alias("bills")).select(
        F.sha2(F.array_join("forms", "\n"), 256).alias("alike"), "forms", "bills")
    shared = pairs(names, "account_id").join(pairs(alike.select("alike", F.explode("forms").alias("form")), "alike"), ["form", "later"])
    return shared.select("account_id", "alike", "later").distinct().join(alike.select("alike", "bills"), "alike")
