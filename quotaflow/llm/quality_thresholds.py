"""Quality rules whose cutoffs limit how many good documents they may reject.

Method: risk-controlled thresholds. Each rule looks at one share that is high in junk (symbols per
word, capital letters, ...). Labelled documents are held out; in each stratum (language) a rule's
cutoffs are tested from the mildest on. A cutoff passes if so few good labelled documents lie above
it that, by the exact binomial distribution, a false-rejection rate at the limit is improbable.
Testing in a fixed order and stopping at the first failure keeps the error probability for all
cutoffs of a rule; dividing it by the number of rules and strata keeps it for all of them together.
Where labels are too few to prove anything, a rule rejects nothing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotaflow.llm import text_arrays as ta

REPEAT_WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines")

# Symbols that are rare in prose.
SYMBOLS = ~ta.byte_set(b"#*$%&|<>")
CAPITALS = ~ta.byte_set(range(65, 91))
MARKS = ~ta.byte_set(b"!?")

# Each rule's share, as an SQL expression; junk has high values.
RULES = {
    "symbols": "try_divide(n_symbols, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "marks": "try_divide(n_marks, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
}


@dataclass(frozen=True)
class Risk:
    """Per stratum, with probability ``1 - error``, at most ``limit`` of good documents are rejected."""

    limit: float = 0.04
    error: float = 0.1
    cutoffs: int = 40


def measure(docs: DataFrame, text_col: str, carried: list[str]) -> DataFrame:
    """The carried columns and counts over each whole text, by task-local array work: no shuffle."""

    def count(batches):
        for batch in batches:
            for lo, hi, data, offsets in ta.slices(batch.column(len(carried))):
                starts, ends, first = ta.spans(data, offsets, ta.IN_WORD)
                owner = ta.owners(first)
                at = ta.windows(first, REPEAT_WINDOW)
                salt = ta.mix(np.arange(1, hi - lo + 1, dtype=np.uint64))
                hashes = ta.rolling_hashes(ta.span_hashes(data, starts, ends), REPEAT_WINDOW)[at]
                again, _ = ta.repeated(hashes ^ salt[owner[at]])
                line_starts, line_ends, lines = ta.spans(data, offsets, ta.IN_LINE)
                has_word = np.concatenate([[0], np.cumsum(ta.IN_WORD[data])])
                full = has_word[line_ends] > has_word[line_starts]
                _, before = ta.repeated(ta.span_hashes(data, line_starts, line_ends) ^ salt[ta.owners(lines)])
                whole = ta.IN_WORD[data] & (data & 0xC0 != 0x80)
                counts = (np.diff(first), ta.per_text(whole, offsets), ta.per_text(SYMBOLS[data], offsets),
                          ta.per_text(before & full, lines),
                          ta.per_text(ta.covered(at[again], REPEAT_WINDOW, len(starts)), first),
                          ta.per_text(CAPITALS[data], offsets), ta.per_text(MARKS[data], offsets), ta.per_text(full, lines))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i)[lo:hi] for i in range(len(carried))), *(pa.array(c.astype(np.int64)) for c in counts)],
                    [*carried, *MEASURES])

    rows = docs.select(*carried, F.col(text_col).cast("string").alias("measured text"))
    schema = T.StructType([*docs.select(*carried).schema.fields, *(T.StructField(m, T.LongType()) for m in MEASURES)])
    return rows.mapInArrow(count, schema)


def improbable(rejected: int, good: int, rate: float, error: float) -> bool:
    """Whether at most ``rejected`` of ``good`` would be rejected with probability ``error`` or less,
    if the true rate were ``rate``."""
    if good == 0 or rejected >= rate * good:
        return False
    total = 0.0
    for k in range(rejected + 1):
        total += math.exp(math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
                          + k * math.log(rate) + (good - k) * math.log1p(-rate))
    return total <= error


def choose_cutoff(good: list[int], bad: list[int], rate: float, error: float) -> int | None:
    """The cutoff to use, given how many good and bad documents fall in each bin, or none.

    Cutoff ``i`` rejects bins above ``i``. Of the proven cutoffs it takes the one that rejects most
    junk for the good documents lost, and of equals the mildest.
    """
    n_good, n_bad = sum(good), sum(bad)
    best, choice = 0.0, None
    for i in range(len(good) - 2, -1, -1):
        lost, caught = sum(good[i + 1:]), sum(bad[i + 1:])
        if not improbable(lost, n_good, rate, error):
            break
        gain = caught / max(n_bad, 1) - 10 * lost / n_good
        if gain > best:
            best, choice = gain, i
    return choice


def fit_cutoffs(measured: DataFrame, labels: DataFrame, id_col: str, stratum_col: str, risk: Risk) -> dict[tuple[str, str], float]:
    """Cutoffs by stratum and rule, from every labelled document.

    The driver sees one count for each stratum, rule and bin, however many labels there are.
    """
    good = labels.where("quality is not null").groupBy(F.col("doc_id").alias(id_col)).agg(F.max("quality").alias("label"))
    labelled = measured.join(good, id_col).withColumn("stratum", stratum(stratum_col))
    bins = [F.struct(F.lit(name).alias("rule"),
                     F.least(F.ceil(F.coalesce(F.expr(share), F.lit(0.0)) * risk.cutoffs), F.lit(risk.cutoffs)).alias("bin")) for name, share in RULES.items()]
    seen = (labelled.select("stratum", (F.col("label") > 0).alias("good"), F.explode(F.array(*bins)).alias("x"))
            .groupBy("stratum", "x.rule", "x.bin", "good").count().collect())
    counts: dict[tuple[str, str], tuple[list[int], list[int]]] = {}
    for r in seen:
        both = counts.setdefault((r["stratum"], r["rule"]), ([0] * (risk.cutoffs + 1), [0] * (risk.cutoffs + 1)))
        both[0 if r["good"] else 1][r["bin"]] += r["count"]
    chosen = {k: choose_cutoff(*v, risk.limit / len(RULES), risk.error / len(counts)) for k, v in counts.items()}
    return {k: i / risk.cutoffs for k, i in chosen.items() if i is not None}


def stratum(column: str):
    """The stratum's name; rows without one share the empty name."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  stratum_col: str = "lang", risk: Risk = Risk(), carried: list[str] | None = None) -> DataFrame:
    """Measure every whole text and decide whether to keep it.

    ``labels`` has doc_id and quality (1 good, 0 junk; null is ignored). Returns the ``carried``
    columns (the id and the stratum unless told otherwise), the counts, base_failed (fewer than 20
    words, or over 30 % of words in repeated windows of 8), rejected_by (the rules above their cutoff)
    and kept. Carried columns with the name of a result are left out. Null texts have no words, so they
    fail. Null strata form one of their own; a stratum without enough labels is judged by the base
    rules alone; repeated rows are judged alike; an empty table gives an empty one.

    Texts are measured in two scans, for the cutoffs and for the verdict, and never shuffled.
    """
    results = (*MEASURES, "base_failed", "rejected_by", "kept")
    cutoffs = fit_cutoffs(measure(docs, text_col, [id_col, stratum_col]), labels, id_col, stratum_col, risk)
    columns = [c for c in carried or [id_col, stratum_col] if c not in results]
    measured = measure(docs.withColumn("its stratum", stratum(stratum_col)), text_col, [*columns, "its stratum"])
    over = F.array().cast("array<string>")
    if cutoffs:
        limits = F.create_map(*(F.lit(x) for (name, rule), c in cutoffs.items() for x in (f"{rule} {name}", c)))
        over = F.array_compact(F.array(*(F.when(F.expr(share) > limits[F.concat(F.lit(f"{rule} "), "its stratum")], F.lit(rule))
                                         for rule, share in RULES.items())))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed).withColumn("rejected_by", over)
            .withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0)).drop("its stratum"))
