"""Table versions and tier dates of replayed uploads against a plain loop. All rows are made up."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from quotaflow.plans import ingest, pipeline_jobs
from quotaflow.plans.versions import FACT_COLS, date_tiers_as_saved, line_versions
from quotaflow.schemas import FACT, TIER_THRESHOLDS

OWN_SCOPE = ("QuickBooks", "Novo")
LINES = {"QuickBooks": ["A", "b", "Cygnus", None], "Novo": ["N"], "Cygnus": ["Cygnus"], "Logiquip": ["cygnus"]}


def made_up(rnd):
    """Stored rows and uploads in random order of time: (time, upload, rows)."""
    def rows(name, source, n):
        line = rnd.sample(LINES[source], rnd.randint(1, len(LINES[source])))
        out = []
        for i in range(n):
            month = rnd.choice([1, 2, None])
            out.append({c: None for c in FACT_COLS} | {
                "file_id": name, "row_no": i, "data_source": source, "product_line": rnd.choice(line), "sales_rep": rnd.choice(["ann", "bob", None]),
                "rev_year": month and 2025, "rev_month": month, "comm_year": 2025, "comm_month": rnd.choice([1, 2, 3]),
                "sales_actual": Decimal(rnd.randint(-20, 90)), "tier2_date": "2020-01"})
        return out

    stored = [r for s in LINES for r in rows(f"old {s}", s, 8)]
    uploads = [(dt.datetime(2025, 1, rnd.randint(1, 9)), i, rows(f"new {i}", rnd.choice(list(LINES)), rnd.randint(1, 6))) for i in range(14)]
    return stored, uploads


def period(r):
    return (r["data_source"], r["rev_month"] is None, r["rev_month"] or r["comm_month"])


def date_tiers(rows, summed, thresholds):
    """Date ``rows`` by the running sales of ``summed``."""
    groups = {}
    for r in sorted(summed, key=lambda r: (r["comm_month"], r["file_id"], r["row_no"])):
        if r["sales_rep"] and r["product_line"]:
            key = r["sales_rep"], r["product_line"].lower()
            total, hit = groups.get(key, (0, None))
            total += r["sales_actual"]
            groups[key] = total, hit or (r["comm_month"] if total >= thresholds.get(key, 10 ** 9) else None)
    for r in rows:
        hit = groups.get((r["sales_rep"], (r["product_line"] or "").lower()), (0, None))[1]
        r["tier2_date"] = f"2025-{hit:02d}" if hit and r["comm_month"] >= hit else None


def replay(stored, uploads, thresholds):
    """Save one upload after another; returns the versions and the last table."""
    table = [r | {"saved": None, "replaced": None} for r in stored]
    versions = list(table)
    for _, upload, lines in sorted(uploads, key=lambda u: u[:2]):
        lines = [r | {"saved": upload, "replaced": None} for r in lines]
        source, products = lines[0]["data_source"], {r["product_line"] for r in lines}
        touched = {period(r) for r in lines}
        single = source == "QuickBooks" and len(products) > 1
        for r in table:
            if period(r) in touched and (not single or r["product_line"] in products):
                r["replaced"] = upload
        table = [r for r in table if r["replaced"] is None] + lines
        versions += lines
        if source in OWN_SCOPE:
            own = [r for r in table if r["data_source"] == source]
            date_tiers(own, own, thresholds)
        else:
            keys = {p.lower() for p in products}
            date_tiers([r for r in table if (r["product_line"] or "").lower() in keys], table, thresholds)
    return versions, table


@pytest.mark.parametrize("seed", range(4))
def test_replay_equals_saving_uploads_one_by_one(spark, seed):
    stored, uploads = made_up(random.Random(seed))
    limits = {("ann", "cygnus"): 150, ("bob", "cygnus"): 60, ("ann", "a"): 50, ("bob", "b"): 0, ("ann", "n"): 40}
    thresholds = spark.createDataFrame([(i, line, rep, 2025, Decimal(v)) for i, ((rep, line), v) in enumerate(limits.items())], TIER_THRESHOLDS)
    facts = spark.createDataFrame([tuple(r[c] for c in FACT_COLS) for r in stored], FACT)
    lines = spark.createDataFrame([(*(r[c] for c in FACT_COLS), u) for _, u, rows in uploads for r in rows], FACT.simpleString()[7:-1].replace(":", " ") + ", upload_id long")
    log = spark.createDataFrame([(u, at) for at, u, _ in uploads], "upload_id long, uploaded_at timestamp")
    versions = line_versions(facts, lines, log)
    want, table = replay(stored, uploads, limits)
    got = {(r["file_id"], r["row_no"]): (r["saved"] and r["saved"]["upload_id"], r["replaced"] and r["replaced"]["upload_id"]) for r in versions.collect()}
    assert got == {(r["file_id"], r["row_no"]): (r["saved"], r["replaced"]) for r in want}
    dated = {(r["file_id"], r["row_no"]): r["tier2_date"] for r in date_tiers_as_saved(versions, thresholds, OWN_SCOPE).collect()}
    assert dated == {(r["file_id"], r["row_no"]): r["tier2_date"] for r in table}


def test_present_versions_are_the_fact_table(spark, odd_dir):
    columns = ["file_id", "row_no", "data_source", "product_line", "sales_rep", "rev_year", "comm_month", "sales_actual", "rev_actual"]
    versions = pipeline_jobs.fact_versions(spark, odd_dir)
    now = Counter(map(tuple, versions.where("replaced_by is null").select(*columns).collect()))
    assert now == Counter(map(tuple, pipeline_jobs.ingest_statements(spark, odd_dir).select(*columns).collect()))
    assert not versions.where("replaced_by is not null").isEmpty()
