"""Uploads applied in several runs, late ones after newer ones, against all at once. All rows are made up."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quotaflow.plans import ingest, resume
from quotaflow.schemas import FACT
from quotaflow.sources import sinks
from tests.test_versions import FACT_COLS, made_up


@pytest.mark.parametrize("seed", range(2))
def test_runs_in_any_order_give_one_result(spark, tmp_path, monkeypatch, seed):
    stored, uploads = made_up(random.Random(seed))
    facts = spark.createDataFrame([tuple(r[c] for c in FACT_COLS) for r in stored], FACT)
    log = spark.createDataFrame([(u, f"new {u}", at) for at, u, _ in uploads], "upload_id long, file_id string, uploaded_at timestamp")
    rows = spark.createDataFrame([tuple(r[c] for c in FACT_COLS) for _, _, part in uploads for r in part], FACT)
    lines = rows.join(log.select("file_id", "upload_id"), "file_id").select(*FACT_COLS, "upload_id")
    loaded = []

    def load(grid, pending, *others):
        loaded.append({r["upload_id"] for r in pending.collect()})
        return lines.join(pending.select("upload_id"), "upload_id", "left_semi")

    monkeypatch.setattr(resume, "gated_lines", load)
    names = ("statement_grid", "rep_territory", "rep_rates", "service_lines", "line_edits")
    tables = SimpleNamespace(statement_uploads=log, **dict.fromkeys(names))
    store, journal = str(tmp_path / "store"), str(tmp_path / "journal")
    sinks.write_fact_store(facts, store)
    newest_first = [u for _, u, _ in sorted(uploads, key=lambda u: u[:2], reverse=True)]
    runs = [set(newest_first[:4]), set(newest_first[4:5]), set(newest_first[5:])]
    for n, run in enumerate(runs):
        only = log.where(F.col("upload_id").isin(*run)).select("upload_id")
        if n == 1:
            # This run stops after writing its lines and before recording them.
            with monkeypatch.context() as m:
                m.setattr(sinks, "record_applied", lambda *a: None)
                resume.apply_pending(spark, store, journal, tables, only)
        assert resume.apply_pending(spark, store, journal, tables, only) == len(run)
    assert resume.apply_pending(spark, store, journal, tables) == 0
    assert loaded == [runs[0], runs[1], runs[1], runs[2]]

    def keys(df):
        return Counter((r["file_id"], r["row_no"]) for r in df.collect())

    assert keys(sinks.read_fact_store(spark, store)) == keys(ingest.apply_uploads(facts, lines, log))
