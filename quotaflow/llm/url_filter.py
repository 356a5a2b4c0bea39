"""Allow or block pages by their URL: host and path rules first, a small classifier for the rest.

Method: logistic regression on hashed character n-grams of host and path. Everything, training
included, is made of DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = (4, 6)
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Training:
    """Size of the classifier and the log-odds above which it blocks.

    ``rows`` bounds the labelled URLs it is fitted to.
    """

    rows: int = 1000
    weights: int = 32768
    steps: int = 60
    rate: float = 2.0
    block_above: float = 0.7


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next slash, question mark or hash, in lower case."""
    return F.translate(F.regexp_extract(after_scheme(url), "^[^/?#]*", 0), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def after_scheme(url: Column) -> Column:
    """The URL without its scheme; empty if it is null or has none."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits host and path, as a struct of rule and verdict, or null.

    A rule is a host and a path in one string, like ``example.com/news/``. It fits that host and its
    subdomains if the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit("." + host)) & F.startswith("path", F.lit(slash + path))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def features(weights: int) -> Column:
    """The numbers of the distinct n-grams in host and path."""
    letters = F.split(F.concat(F.lit("^"), "host", "path", F.lit("$" * max(GRAMS))), "")
    grams = [F.transform(F.sequence(F.lit(1), F.size(letters) - n + 1), lambda i, n=n: F.array_join(F.slice(letters, i, n), "")) for n in GRAMS]
    return F.array_distinct(F.transform(F.concat(*grams), lambda g: F.pmod(F.xxhash64(g), F.lit(weights)).cast("int")))


def total(numbers: Column, value) -> Column:
    """The sum of a value over an array."""
    return F.aggregate(numbers, F.lit(0.0), lambda s, x: s + value(x))


def fit(labelled: DataFrame, training: Training) -> DataFrame:
    """One row with the weights; ``labelled`` has host, path and blocked.

    The examples are the ``training.rows`` distinct URLs with the smallest hashes. They and, for each
    weight, the examples that use it are arrays in one row of bounded size; each step of gradient
    descent looks up one in the other.
    """
    key = F.xxhash64("host", "path")
    chosen = labelled.groupBy("host", "path").agg(F.max("blocked").alias("blocked")).orderBy(key, "host", "path").limit(training.rows)
    rows = chosen.select(F.struct(key.alias("key"), "host", "path", F.col("blocked").cast("double").alias("y"), features(training.weights).alias("f")).alias("x"))
    examples = rows.agg(F.sort_array(F.collect_list("x")).alias("examples"))
    used = examples.select(F.posexplode("examples").alias("i", "x")).select("i", F.explode("x.f").alias("w")).groupBy("w").agg(F.sort_array(F.collect_list("i")).alias("users"))
    every = labelled.sparkSession.range(training.weights).select(F.col("id").cast("int").alias("w")).join(used, "w", "left")
    users = every.agg(F.sort_array(F.collect_list(F.struct("w", F.coalesce("users", F.array().cast("array<int>")).alias("users")))).alias("users"))

    def step(w: Column, _) -> Column:
        misses = F.transform("examples", lambda e: e["y"] - 1 / (1 + F.exp(-total(e["f"], lambda f: F.get(w, f)))))
        n = F.greatest(F.size("examples"), F.lit(1))
        moved = F.transform(F.array(misses), lambda m: F.transform(w, lambda v, i: v + training.rate / n * total(F.get(F.col("users"), i)["users"], lambda u: F.get(m, u))))
        return F.get(moved, F.lit(0))

    start = F.array_repeat(F.lit(0.0), training.weights)
    return examples.withColumn("users", users.scalar()).select(F.aggregate(F.sequence(F.lit(1), F.lit(training.steps)), start, step).alias("weights"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], labelled: DataFrame, id_col: str = "page_id",
               url_col: str = "url", training: Training = Training()) -> DataFrame:
    """Decide for every page whether its URL is allowed.

    ``rules`` are pairs of verdict (allow or block) and rule. ``labelled`` is a small table of url and blocked
    (1 or 0); the classifier fitted to it judges pages that no rule fits. Returns the id column, host, path,
    rule, score (log-odds of block, where no rule fits) and verdict. A null URL, or one without ://, has an
    empty host and path. Without labelled URLs all such pages are allowed. Repeated rows
    are judged alike; other columns are ignored; an empty table gives an empty one.
    """
    url = F.col(url_col)
    parts = pages.select(id_col, host_of(url).alias("host"), path_of(url).alias("path")).withColumn("found", matching_rule(rules))
    examples = labelled.where("blocked is not null").select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "blocked")
    weighed = parts.withColumn("weights", fit(examples, training).scalar())
    scored = weighed.withColumn("score", F.when(F.col("found").isNull(), total(features(training.weights), lambda f: F.get("weights", f))))
    verdict = F.coalesce("found.verdict", F.when(F.col("score") > training.block_above, "block").otherwise("allow"))
    return scored.select(id_col, "host", "path", F.col("found.rule").alias("rule"), "score", verdict.alias("verdict"))
