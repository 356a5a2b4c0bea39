"""Territory lookups, period replacement and idempotent saves."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from quotaflow.operators.attribution import attribute_rep, prepare_territory, service_line_lookup
from quotaflow.schemas import FACT, REP_TERRITORY
from quotaflow.sources import sinks as S

TERR = [(1, "Cygnus", "Name", "Acme ", "A ", dt.date(2020, 1, 1), dt.date(2025, 3, 15)),
        (2, "Cygnus", "Name", "Acme", "B", dt.date(2025, 3, 15), None),
        (3, "Cygnus", "Name", "Acme", "C", dt.date(2025, 3, 15), None),
        (4, "Novo", "Name", "Acme", "Z", dt.date(2020, 1, 1), None)]


def test_territory_is_not_sent_whole_to_every_task(spark, tmp_path):
    """A small file can hold a very large territory."""
    spark.createDataFrame(TERR, REP_TERRITORY).write.parquet(str(tmp_path / "territory"))
    timeline = prepare_territory(spark.read.parquet(str(tmp_path / "territory")))
    assert sorted((r["source"], r["_rep"]) for r in timeline.collect()) == [("Cygnus", "A"), ("Cygnus", "B"), ("Novo", "Z")]
    assert "Broadcast" not in timeline._jdf.queryExecution().executedPlan().toString()


def test_month_start_and_exact_date_lookups(spark):
    terr = spark.createDataFrame(TERR, REP_TERRITORY)
    lines = spark.createDataFrame([(1, " Acme", dt.date(2025, 3, 20)), (2, "Nobody", dt.date(2025, 3, 20))],
                                  "id int, customer string, d date")
    exact = attribute_rep(lines, terr, "Cygnus", "customer", "d").orderBy("id").collect()
    start = attribute_rep(lines, terr, "Cygnus", "customer", F.trunc("d", "month")).orderBy("id").collect()
    assert [r["sales_rep"] for r in exact] == ["B", None]
    assert [r["sales_rep"] for r in start] == ["A", None]
    assert lines.count() == len(exact)


def test_last_service_line_mapping_wins(spark):
    sl = spark.createDataFrame([(1, "Repair", "A"), (2, "Repair", "B"), (3, " Repair", "C")],
                               "row_no long, service_line string, product_line string")
    got = {r["service_line"]: r["product_line"] for r in service_line_lookup(sl).collect()}
    assert got == {"Repair": "B", " Repair": "C"}


def fact(file_id, row_no, source, year, month, sales, line="L"):
    return (file_id, row_no, source, line, "Ann", None, year, month, year, month, D(sales), None, None,
            None, None, None)


def test_replace_periods_keeps_other_months_and_is_idempotent(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="facts-"), "store")
    stored = spark.createDataFrame([fact("x", 1, "Novo", 2025, 1, "1"), fact("x", 2, "Novo", 2025, 2, "2"),
                                    fact("y", 1, "Cygnus", 2025, 2, "3")], FACT)
    S.write_fact_store(stored, store)
    batch = spark.createDataFrame([fact("z", 1, "Novo", 2025, 2, "9")], FACT)
    for _ in range(2):
        S.replace_source_periods(spark, store, batch, "Novo")
        got = sorted((r["file_id"], r["rev_month"]) for r in S.read_fact_store(spark, store).collect())
        assert got == [("x", 1), ("y", 2), ("z", 2)]


def test_replace_by_line(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="facts-"), "store")
    stored = spark.createDataFrame([fact("a", 1, "QuickBooks", 2025, 1, "1", "A"),
                                    fact("a", 2, "QuickBooks", 2025, 1, "1", "B"),
                                    fact("a", 3, "QuickBooks", 2025, 1, "1", "C")], FACT)
    S.write_fact_store(stored, store)
    two_lines = spark.createDataFrame([fact("n", 1, "QuickBooks", 2025, 1, "5", "A"),
                                       fact("n", 2, "QuickBooks", 2025, 1, "5", "B")], FACT)
    S.replace_periods_by_line(spark, store, two_lines, "QuickBooks")
    got = sorted((r["file_id"], r["product_line"]) for r in S.read_fact_store(spark, store).collect())
    assert got == [("a", "C"), ("n", "A"), ("n", "B")]
    one_line = spark.createDataFrame([fact("m", 1, "QuickBooks", 2025, 1, "5", "A")], FACT)
    S.replace_periods_by_line(spark, store, one_line, "QuickBooks")
    got = sorted((r["file_id"], r["product_line"]) for r in S.read_fact_store(spark, store).collect())
    assert got == [("m", "A")]


def test_overlapping_segments_are_reported(spark):
    from quotaflow.operators.attribution import territory_overlaps
    terr = spark.createDataFrame(TERR, REP_TERRITORY)
    got = [(r["source"], r["field_value"], str(r["segment_from"]), r["segment_until"], r["rows"],
            r["reps"], r["winning_row_no"]) for r in territory_overlaps(terr).collect()]
    assert got == [("Cygnus", "Acme", "2025-03-15", None, 2, 2, 2)]


def undated(file_id, row_no, source, month, line="L"):
    return (file_id, row_no, source, line, "Ann", None, None, None, 2025, month, D("1"), None, None, None, None, None)


def saved(spark, stored, save):
    store = os.path.join(tempfile.mkdtemp(prefix="facts-"), "store")
    S.write_fact_store(spark.createDataFrame(stored, FACT), store)
    save(store)
    return sorted((r["file_id"], r["row_no"]) for r in S.read_fact_store(spark, store).collect())


def test_undated_lines_replace_only_their_commission_month(spark):
    stored = [undated("a", 1, "Novo", 1), undated("a", 2, "Novo", 2), fact("a", 3, "Novo", 2025, 1, "1")]
    batch = spark.createDataFrame([undated("b", 1, "Novo", 2)], FACT)
    got = saved(spark, stored, lambda store: S.replace_source_periods(spark, store, batch, "Novo"))
    assert got == [("a", 1), ("a", 3), ("b", 1)]


def test_undated_lines_of_other_products_survive(spark):
    stored = [undated("a", i, "QuickBooks", 1, line) for i, line in enumerate("ABC")]
    batch = spark.createDataFrame([undated("b", i, "QuickBooks", 1, line) for i, line in enumerate("AB")], FACT)
    got = saved(spark, stored, lambda store: S.replace_periods_by_line(spark, store, batch, "QuickBooks"))
    assert got == [("a", 2), ("b", 0), ("b", 1)]


def test_a_year_without_new_rows_is_cleared(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="years-"), "t")
    rows = spark.createDataFrame([(1, 2025), (2, 2026)], "v int, year int")
    S.write_by_year(rows, path)
    S.replace_year(spark, path, rows.where("false"), 2026)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, 2025)]


def test_a_large_month_is_written_as_several_files(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="facts-"), "store")
    given = {"row_no": F.col("id"), "data_source": F.lit("Novo"), "rev_year": F.lit(2025), "rev_month": F.lit(1),
             "row_hash": F.sha2(F.col("id").cast("string"), 256)}
    many = spark.range(0, 200_000, 1, 4).select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FACT))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        S.write_fact_store(many, store)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(set(spark.read.parquet(store).inputFiles())) > 1


def test_uploads_keep_undated_lines_and_other_product_lines(spark):
    """Two uploads of each source; the later one replaces what it holds."""
    from quotaflow.plans.ingest import apply_uploads
    uploads = spark.createDataFrame([(1, dt.datetime(2025, 1, 1)), (2, dt.datetime(2025, 2, 1))], "upload_id long, uploaded_at timestamp")
    stored = spark.createDataFrame([undated("old", 1, "Novo", 1), undated("old", 2, "Novo", 9), fact("old", 3, "QuickBooks", 2025, 1, "1", "C")], FACT)
    first = spark.createDataFrame([undated("u1", 1, "Novo", 1), undated("u1", 2, "Novo", 2), fact("u1", 3, "QuickBooks", 2025, 1, "1", "A"),
                                   fact("u1", 4, "QuickBooks", 2025, 1, "1", "B"), fact("u1", 5, "Novo", 2025, 2, "1")], FACT)
    second = spark.createDataFrame([undated("u2", 1, "Novo", 2), undated("u2", 2, "Novo", 2), fact("u2", 3, "QuickBooks", 2025, 1, "1", "B"),
                                    fact("u2", 4, "QuickBooks", 2025, 1, "1", "D")], FACT)
    lines = first.withColumn("upload_id", F.lit(1).cast("long")).union(second.withColumn("upload_id", F.lit(2).cast("long")))
    out = apply_uploads(stored, lines, uploads)
    want = [("old", 2), ("old", 3), ("u1", 1), ("u1", 3), ("u1", 5), ("u2", 1), ("u2", 2), ("u2", 3), ("u2", 4)]
    assert sorted((r["file_id"], r["row_no"]) for r in out.collect()) == want
    again = apply_uploads(out, lines, uploads)
    assert sorted((r["file_id"], r["row_no"]) for r in again.collect()) == want
