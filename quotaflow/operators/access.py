"""Who sees which facts, and the selector lists and slices the reports are filtered by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.schemas import MONTHS


def viewers(access: DataFrame) -> DataFrame:
    """One row per viewer with its effective permission; admin wins over user."""
    return (access.groupBy("sales_rep")
            .agg(F.max((F.col("permission") == "admin").cast("int")).alias("_admin"),
                 F.max((F.col("permission") == "user").cast("int")).alias("_user"))
            .select(F.col("sales_rep").alias("viewer"),
                    F.when(F.col("_admin") == 1, "admin").when(F.col("_user") == 1, "user")
                    .alias("level")))


def scope_to_viewer(facts: DataFrame, access: DataFrame, viewer: str | None = None) -> DataFrame:
    """Every (viewer, visible fact row): users see their own rows, admins all; others nothing.

    With ``viewer`` only that one's rows, which is what a page shows. User visibility is an equi-join on the
    rep. Admin visibility is by definition every row times every admin; Spark broadcasts the admins if their
    estimated size allows.
    """
    v = viewers(access if viewer is None else access.where(F.col("sales_rep") == viewer))
    users = v.where(F.col("level") == "user").select("viewer")
    admins = v.where(F.col("level") == "admin").select("viewer")
    own = facts.join(users, facts["sales_rep"] == users["viewer"])
    every = facts.crossJoin(admins)
    cols = ["viewer", "file_id", "row_no", "sales_rep", "sales_actual"]
    return own.select(*cols).unionByName(every.select(*cols))


def dimension_values(facts: DataFrame) -> DataFrame:
    """Distinct reps, commission years (as text) and product lines of the facts."""
    reps = facts.select(F.lit("rep").alias("dimension"), F.col("sales_rep").alias("value"))
    years = facts.select(F.lit("year").alias("dimension"), F.col("comm_year").cast("string").alias("value"))
    lines = facts.select(F.lit("line").alias("dimension"), F.col("product_line").alias("value"))
    return reps.union(years).union(lines).where(F.col("value").isNotNull()).distinct()


def upload_status_grid(status: DataFrame) -> DataFrame:
    """Product line by month 'data received' flags, unset read as false."""
    return status.select("product_line", *[F.coalesce(F.col(m), F.lit(False)).alias(m) for m in MONTHS])


def top_rep(facts: DataFrame) -> DataFrame:
    """The most frequent non-null rep (ties: the smallest name), as a one-row DataFrame."""
    return (facts.where(F.col("sales_rep").isNotNull()).groupBy("sales_rep").count()
            .orderBy(F.desc("count"), F.asc("sales_rep")).limit(1).select("sales_rep"))


def slice_facts(facts: DataFrame, year: int, line: str, reps: DataFrame) -> DataFrame:
    """Facts of a year on each calendar, for the given reps exactly and a line in any case."""
    f = facts.join(reps, "sales_rep", "left_semi").where(F.lower("product_line") == line.lower())
    rev = f.where(F.col("rev_year") == year).withColumn("calendar", F.lit("revenue"))
    com = f.where(F.col("comm_year") == year).withColumn("calendar", F.lit("commission"))
    cols = ["calendar", "file_id", "row_no", "sales_rep", "product_line", "sales_actual"]
    return rev.select(*cols).unionByName(com.select(*cols))
