import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import types as T

from cohortspark.plans import audit_jobs, cleaning_jobs
from cohortspark.session import written
from cohortspark.sources import SourceTables
from cohortspark.sources.tables import SCHEMAS
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name, form", [
    ("Acme, Inc.", "acme"), ("ACME CO LTD", "acme"), ("Café  Müller GmbH", "cafe muller"), ("Acme c/o Harbour Agents LLC", "acme"),
    ("Inc", ""), ("", ""), ("Co-op 24", "coop 24"), ("Acme C/O", "acme")])
def test_company_names_lose_what_varies(name, form):
    assert audit_jobs.company_name_form(name) == form


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_import_match_audit_equals_pairing_everything(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = SourceTables(spark, root)
    forms, bills = defaultdict(set), defaultdict(set)
    for r in t.companies.collect():
        if r.account_id is not None and r.company_name is not None:
            forms[r.account_id].add(audit_jobs.company_name_form(r.company_name))
    for r in t.import_bills.collect():
        if r.consignee is not None:
            bills[audit_jobs.company_name_form(r.consignee)].add(r.bill_id)
    matched = defaultdict(set)
    for r in t.matches.where("is_confirmed").collect():
        matched[r.account_id].add(r.bill_id)
    expected = {}
    for account in {r.account_id for r in t.accounts.collect()}:
        named = set().union(*[bills[f] for f in forms[account] if f and f in bills])
        if named or matched[account]:
            expected[account] = (len(named), len(matched[account]), len(named & matched[account]))
    rows = audit_jobs.import_match_audit(spark, root).collect()
    assert {r.account_id: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected)


def test_import_match_audit_never_pairs_accounts_with_all_bills_of_a_name(spark, monkeypatch):
    # Made-up names: every account has its own name and one that all share.
    folder, n = tempfile.mkdtemp(prefix="audit-", dir="/tmp"), 300
    tables = {
        "accounts": [(f"a{i}",) for i in range(n)],
        "companies": [(2 * i + own, f"a{i}", f"Trader {i}" if own else "Harbour Ltd") for i in range(n) for own in (0, 1)],
        "import_bills": [(i, 1, "HARBOUR") for i in range(n)] + [(i, 2, f"trader {i}") for i in range(0, n, 3)] + [(n, 1, "Trader 0")],
        "matches": [(f"a{i}", i + 1, True) for i in range(n)],
    }
    columns = {"accounts": ["account_id"], "companies": ["client_id", "account_id", "company_name"],
               "import_bills": ["bill_id", "line_no", "consignee"], "matches": ["account_id", "bill_id", "is_confirmed"]}
    for name, rows in tables.items():
        given = SCHEMAS[name]
        spark.createDataFrame([dict(zip(columns[name], row)) for row in rows], T.StructType(
            [T.StructField(f.name, f.dataType) for f in given])).write.parquet(f"{folder}/{name}.parquet")
    sizes = []
    monkeypatch.setattr(audit_jobs, "written", lambda df, name: sizes.append(df.count()) or written(df, name))
    found = {r.account_id: tuple(r)[1:] for r in audit_jobs.import_match_audit(spark, folder).collect()}
    assert found == {f"a{i}": (n + (i == 0), 1, int(i + 1 < n)) for i in range(n)}
    assert max(sizes) <= 2 * n


def test_sector_lookups_can_come_from_csv_files(spark, root):
    folder = tempfile.mkdtemp(prefix="lookups-", dir="/tmp")
    paths = {}
    for name in ("sector_codes", "vendor_sectors", "own_sectors"):
        table = SourceTables(spark, root)[name]
        paths[name] = os.path.join(folder, f"{name}.csv")
        lines = [table.columns, *map(tuple, table.collect())]
        with open(paths[name], "w", encoding="utf-8-sig", newline="") as out:  # with a byte-order mark
            out.write("".join(",".join('"' + v.replace('"', '""') + '"' for v in line) + "\r\n" for line in lines))
    for job in (audit_jobs.unmapped_labels, cleaning_jobs.clean_modelling_table):
        plain, from_csv = job(spark, root), job(spark, root, csv_lookups=paths)
        assert plain.count() == from_csv.count() and plain.exceptAll(from_csv).isEmpty()
