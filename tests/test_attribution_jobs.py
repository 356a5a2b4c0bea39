"""Suggested reps and near territory entries against plain loops."""

import datetime as dt
import random

from quotaflow.operators.near_names import near_names
from quotaflow.plans import attribution_jobs as A
from quotaflow.plans import pipeline_jobs
from quotaflow.schemas import LINE_EDITS, REP_TERRITORY
from quotaflow.sources.tables import Tables


def edits_apart(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_near_names_equal_comparing_all(spark):
    # Made-up names: short, empty and with letters outside ASCII.
    rnd = random.Random(3)
    words = ["", "a", "é", "ab", *("".join(rnd.choices("abé ", k=rnd.randint(2, 9))) for _ in range(60))]
    names, entries = sorted(set(words[:40])), sorted({*words[30:], "", "a"})
    rows = [spark.createDataFrame([("s", w) for w in part], f"source string, {c} string") for part, c in ((names, "name"), (entries, "entry"))]
    got = {(r["name"], r["entry"]): r["distance"] for r in near_names(*rows, ["source"]).collect()}
    assert got == {(a, b): edits_apart(a, b) for a in names for b in entries if edits_apart(a, b) <= 2}


def test_near_names_are_spread_over_tasks(spark, tmp_path):
    """Each name makes hundreds of rows, so a short list must not stay in one task."""
    for column in ("name", "entry"):
        spark.range(300).selectExpr("'s' AS source", f"concat('made up name ', id) AS {column}").coalesce(1).write.parquet(str(tmp_path / column))
    found = near_names(*(spark.read.parquet(str(tmp_path / c)) for c in ("name", "entry")), ["source"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and plan.count("REPARTITION_BY_NUM") == 2


def test_territory_entries_near_uncovered_customers(spark):
    keys = [("Cygnus", k) for k in ("Mercy Hospital", "Mercy Hospital", "mercy  hospitl", "St. Ann", "", None, "Far away")] + [("Ternio", "Mercy Hospital")]
    entries = [(1, "Cygnus", "c", " Mercy Hospital ", "ann", None, None), (2, "Cygnus", "c", "ST.  ANN", "bob", None, None), (3, "Cygnus", "c", None, "bob", None, None),
               (4, "Cygnus", "c", "St Anna", "bob", None, None), (5, "Cygnus", "c", "ST.  ANN", "eve", None, None)]
    got = A.near_territory_entries(spark.createDataFrame(keys, "source string, customer_key string"), spark.createDataFrame(entries, REP_TERRITORY))
    assert sorted(map(tuple, got.collect())) == [("Cygnus", "St. Ann", "ST.  ANN", 0, 1), ("Cygnus", "St. Ann", "St Anna", 2, 1), ("Cygnus", "mercy  hospitl", "Mercy Hospital", 1, 1)]


def test_the_last_earlier_assignment_is_suggested(spark):
    lines = [(f"f{day}", i, "Novo", c, rep) for day in (1, 2, 3) for i, (c, rep) in enumerate([("x", None), ("x", "ann"), ("y", " "), ("z", "gone")])]
    edits = [(1, "f1", 0, False, "ann", None), (2, "f1", 1, False, "Bob ", None), (3, "f2", 1, False, "eve", None), (4, "f2", 1, True, "eve", None),
             (5, "f1", 2, False, "cat", None), (6, "f2", 2, False, "dan", None), (7, "f1", 3, False, "ann", None), (8, "f1", 3, False, None, dt.date(2025, 1, 1)), (9, "f1", 99, False, "ann", None)]
    uploads = spark.createDataFrame([(f"f{d}", dt.datetime(2025, 1, d)) for d in (1, 2, 3)], "file_id string, uploaded_at timestamp")
    rates = spark.createDataFrame([("ann",), (None,)], "sales_rep string")
    got = A.suggest_reps(spark.createDataFrame(lines, "file_id string, row_no long, data_source string, customer string, sales_rep string"),
                         spark.createDataFrame(edits, LINE_EDITS), uploads, rates)
    nobody = (None, None)
    assert {(r["file_id"], r["customer"]): (r["suggested_rep"], r["edit_id"]) for r in got.collect()} == {
        ("f1", "x"): nobody, ("f1", "y"): nobody, ("f1", "z"): nobody, ("f2", "x"): ("Bob ", 2), ("f2", "y"): ("cat", 5), ("f2", "z"): nobody,
        ("f3", "x"): ("Bob ", 2), ("f3", "y"): ("dan", 6), ("f3", "z"): nobody}


def test_suggestions_for_stored_lines(spark, odd_dir):
    t = Tables(spark, odd_dir)
    times = {r["file_id"]: r["uploaded_at"] for r in t.statement_uploads.collect()}
    known = {r["sales_rep"] for r in t.rep_rates.collect()} - {None}
    last = {}
    for e in sorted(t.line_edits.collect(), key=lambda e: e["edit_id"]):
        last[e["file_id"], e["row_no"]] = e
    lines = pipeline_jobs.customer_lines(t).collect()
    given = {}
    for r in lines:
        e = last.get((r["file_id"], r["row_no"]))
        if e and e["sales_rep"] is not None and not e["deleted"]:
            given.setdefault((r["data_source"], r["customer"]), []).append((times[r["file_id"]], e["edit_id"], e["sales_rep"]))
    want = []
    for r in lines:
        if r["sales_rep"] not in known or not r["sales_rep"].strip(" "):
            before = [g for g in given.get((r["data_source"], r["customer"]), []) if g[0] < times[r["file_id"]]]
            _, edit, rep = max(before, default=(None, None, None))
            want.append((r["file_id"], r["row_no"], r["data_source"], r["customer"], rep, edit))
    got = [tuple(r) for r in A.carry_over_reps(spark, odd_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and any(r[5] for r in got)


def test_near_entries_of_stored_lines(spark, small_dir):
    got = A.match_territory_names(spark, small_dir).collect()
    assert len({tuple(r)[:3] for r in got}) == len(got)
    assert all(edits_apart(" ".join(r["customer_key"].lower().split()), " ".join(r["field_value"].lower().split())) == r["distance"] for r in got)
