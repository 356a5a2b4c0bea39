"""Remove passages of many words that an earlier document already has.

Method: a count-min sketch, merged from what all partitions counted, bounds from above in how many
places a window of words can occur; a second pass groups exactly those windows that the sketch
takes for repeated. No repeated window is lost, because the sketch never counts too low.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm import text_arrays as ta
from quotaflow.llm.repeats import Windows, without_repeats


def in_earlier_document(anchors, ids, data, offsets, length: int) -> np.ndarray:
    """Group equal windows of words; mark those whose document isn't the group's smallest."""
    starts, ends, first = ta.spans(data, offsets, ta.IN_WORD)
    at = ta.windows(first, length)
    a, b = (ta.rolling_hashes(ta.span_hashes(data, starts, ends, seed), length)[at] for seed in (1, 2))
    doc = ids[np.searchsorted(first, at, "right") - 1]
    order = np.lexsort((b, a))
    new = np.ones(len(order), bool)
    new[1:] = (a[order[1:]] != a[order[:-1]]) | (b[order[1:]] != b[order[:-1]])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    least = np.minimum.reduceat(doc[order], np.flatnonzero(new)) if len(order) else doc
    return doc > least[group]


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            window: int = 50) -> DataFrame:
    """Drop every word covered by ``window`` words that also start in a document with a smaller number.

    Returns doc_id, n_words, removed (array of start and end, in words) and text (the kept words,
    one blank between them). Windows are judged on the texts as given. A null or empty text has no
    words and stays empty; rows that share a document number never remove each other's words, and
    rows without one come last;
    other columns are ignored; an empty table gives an empty one.
    """
    unit = Windows(window, max(1, window // 6), True)
    out = without_repeats(docs, id_col, text_col, unit, in_earlier_document)
    return out.select("doc_id", F.col("n_items").alias("n_words"), "removed", F.col("kept").cast("string").alias("text"))
