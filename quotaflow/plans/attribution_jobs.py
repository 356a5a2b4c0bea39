"""Help with lines that the territory gives no rep: earlier hand assignments and misspelt territory entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaflow.functions.cells import one_spelling, trim_spaces
from quotaflow.operators.near_names import near_names
from quotaflow.plans import loaders as L
from quotaflow.plans.pipeline_jobs import customer_lines
from quotaflow.session import store
from quotaflow.sources.tables import Tables


def suggest_reps(lines: DataFrame, edits: DataFrame, uploads: DataFrame, rates: DataFrame) -> DataFrame:
    """For each line without a known rep, the rep last assigned by hand to its customer in an earlier upload.

    ``lines`` carry data_source and customer. An assignment is the last edit of a line, if it sets a rep and keeps the line.
    Lines and assignments meet once per customer and upload time, so a customer with very many lines is no large group.
    """
    times = uploads.select("file_id", "uploaded_at").dropDuplicates(["file_id"])
    customer = ["data_source", "customer"]
    timed = store(lines.select("file_id", "row_no", *customer, "sales_rep").join(times, "file_id"), "customer-lines")
    known = rates.where("sales_rep is not null").select("sales_rep", F.lit(True).alias("known")).distinct()
    open_lines = timed.join(known, "sales_rep", "left").where(F.col("known").isNull() | (trim_spaces("sales_rep") == ""))

    last = edits.groupBy("file_id", "row_no").agg(F.max_by(F.struct("edit_id", "sales_rep", "deleted"), "edit_id").alias("e"))
    assigned = last.where("e.sales_rep is not null and not e.deleted").select("file_id", "row_no", F.struct("e.edit_id", "e.sales_rep").alias("_edit"))
    given = timed.join(assigned, ["file_id", "row_no"]).select(*customer, "uploaded_at", "_edit")
    asked = open_lines.select(*customer, "uploaded_at", F.lit(None).cast(given.schema["_edit"].dataType).alias("_edit")).distinct()
    # One row per customer and time; the rows before it are the earlier uploads.
    moments = asked.union(given).groupBy(*customer, "uploaded_at").agg(F.max("_edit").alias("_edit"))
    earlier = Window.partitionBy(*customer).orderBy("uploaded_at").rowsBetween(Window.unboundedPreceding, -1)
    found = moments.select(*customer, "uploaded_at", F.last("_edit", ignorenulls=True).over(earlier).alias("_edit")).where("_edit is not null")
    return open_lines.join(found, [*customer, "uploaded_at"], "left").select(
        "file_id", "row_no", *customer, F.col("_edit.sales_rep").alias("suggested_rep"), F.col("_edit.edit_id").alias("edit_id"))


def carry_over_reps(spark: SparkSession, base: str) -> DataFrame:
    """A rep for every line that has none or one without rates, from the last hand assignment of the same customer."""
    t = Tables(spark, base)
    return suggest_reps(customer_lines(t), t.line_edits, t.statement_uploads, t.rep_rates)


def near_territory_entries(keys: DataFrame, territory: DataFrame) -> DataFrame:
    """Territory entries that nearly match a ``customer_key`` of the same source which no entry covers.

    Case and spacing don't count as differences. ``keys`` has one row per statement line.
    """
    entries = territory.select("source", trim_spaces("field_value").alias("field_value")).where("field_value is not null").distinct()
    counted = keys.where("customer_key != ''").groupBy("source", "customer_key").agg(F.count("*").alias("lines"))
    missing = counted.join(entries.withColumnRenamed("field_value", "customer_key"), ["source", "customer_key"], "left_anti")
    # Stored, as it is used twice and the statements behind it are large.
    missing = store(missing.withColumn("name", one_spelling("customer_key")), "uncovered-customers")
    entries = entries.withColumn("entry", one_spelling("field_value"))
    return (near_names(missing, entries, ["source"]).join(missing, ["source", "name"]).join(entries, ["source", "entry"])
            .select("source", "customer_key", "field_value", "distance", "lines"))


def match_territory_names(spark: SparkSession, base: str) -> DataFrame:
    """Territory entries at most two typing mistakes away from customers that no entry covers."""
    t = Tables(spark, base)
    loaded = {"Cygnus": (L.load_cygnus, "customer"), "Logiquip": (L.load_logiquip, "key"), "Ternio": (L.load_ternio, "client")}
    keys = [load(t.statement_grid, t.statement_uploads, t.rep_territory).select(F.lit(source).alias("source"), trim_spaces(key).alias("customer_key"))
            for source, (load, key) in loaded.items()]
    return near_territory_entries(keys[0].union(keys[1]).union(keys[2]), t.rep_territory)
