"""Cell parsing: money, percents, identifiers, dates and text."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from quotaflow.functions.cells import WS, clean_text, composite_key, normalize_id, strip_ws
from quotaflow.functions.dates import parse_date
from quotaflow.functions.numbers import parse_money, parse_percent
from quotaflow.sources.grid import file_rows


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_money(spark):
    vals = ["$1,234.50", "(5.00)", "", None, " 12.30 ", "$-5.00", "1234.5", "n/a", "0.125", "0.135"]
    assert one_col(spark, vals, parse_money) == [D("1234.50"), None, None, None, D("12.30"), D("-5.00"),
                                                 D("1234.50"), None, D("0.12"), D("0.14")]
    assert one_col(spark, ["$5", "1,000", "x"], lambda c: parse_money(c, junk=0, strip=",")) == \
        [D("0.00"), D("1000.00"), D("0.00")]


def test_percent_modes(spark):
    auto = one_col(spark, ["7,5%", "5", "0.05", "1", "n/a", None], lambda c: parse_percent(c, "auto"))
    assert [float(x) for x in auto] == [0.075, 0.05, 0.05, 0.01, 0, 0]
    assert one_col(spark, ["7.5%", "x"], lambda c: parse_percent(c, "as_is")) == [D("7.500000"), None]
    assert one_col(spark, ["8,0%"], lambda c: parse_percent(c, "divide", True)) == [D("0.080000")]


def test_normalize_id(spark):
    assert one_col(spark, ["123.0", "02134", "A-17", "0", "", None, "1.2.3", ".5"], normalize_id) == \
        ["123", "2134", "A-17", "0", "", None, "1.2.3", "0"]


def test_dates(spark):
    vals = ["3/7/2025", "03-07-2025", "2025-03-07", "2025-03-07 00:00:00", "2/30/2025", "TBD", "13/1/2025", None]
    got = one_col(spark, vals, parse_date)
    assert [str(x) if x else None for x in got] == ["2025-03-07"] * 4 + [None] * 4
    strict = one_col(spark, ["03-07-2025", "3-7-2025"], lambda c: parse_date(c, ("us_dash_strict",)))
    assert [str(x) if x else None for x in strict] == ["2025-03-07", None]


def test_clean_text(spark):
    # Made-up cell texts with non-breaking and wide spaces.
    vals = ["  A  b  ", "nan", "　", None, "NaN"]
    assert one_col(spark, vals, clean_text) == ["A  b", None, None, None, "NaN"]
    assert one_col(spark, vals, lambda c: clean_text(c, collapse=True)) == ["A b", None, None, None, "NaN"]


def test_every_kind_of_white_space_is_trimmed(spark):
    # Made-up texts: each character below U+3100 around a letter.
    texts = spark.range(1, 0x3100).select(F.expr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')").alias("c")).select(F.concat("c", F.lit("a b"), "c").alias("v"))
    assert texts.where(strip_ws("v") != F.regexp_replace("v", f"^{WS}+|{WS}+$", "")).count() == 0
    assert texts.where(strip_ws("v") == "a b").count() == 29


def test_composite_key(spark):
    df = spark.createDataFrame([("5521", "Acme"), (None, "Acme")], "z string, c string")
    assert [r[0] for r in df.select(composite_key("z", "c")).collect()] == ["5521; Acme", None]


def test_loading_has_long_expressions_compiled_in_pieces(spark):
    option = "spark.sql.codegen.hugeMethodLimit"
    rows, files = spark.range(1).selectExpr("'f' file_id"), spark.range(1).selectExpr("'f' file_id")
    spark.conf.unset(option)
    file_rows(rows, files)
    assert int(spark.conf.get(option)) == 8000
    spark.conf.set(option, "9000")
    file_rows(rows, files)
    assert int(spark.conf.get(option)) == 9000
    spark.conf.unset(option)
