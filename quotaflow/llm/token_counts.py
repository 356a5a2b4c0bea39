"""Count the tokens that a unigram tokenizer makes of every document.

Method: trie-shared dynamic programming. The distinct words of a batch, in sorted order, are a walk
through their trie. The best segmentation of a prefix is worked out once, when the walk first reaches it,
and every word below starts from there. Counts at the words' ends are then added up for each document.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quotaflow.llm import text_arrays as ta

KNOWN_WORDS = 1_000_000
WORD_START = "▁"


class Unigram:
    """Pieces with log probabilities. A character without a piece is spelled as its UTF-8 bytes."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte = min(scores.values(), default=0.0) - 10
        self.known: dict[int, int] = {}

    def counts(self, words: list[str]) -> list[int]:
        """The number of pieces in the most probable segmentation of each word.

        ``words`` must be sorted. Of segmentations with equal scores, the one with the longer last piece
        counts.
        """
        best, pieces, above, out = [0.0], [0], "", []
        for word in words:
            shared, most = 0, min(len(word), len(above))
            while shared < most and word[shared] == above[shared]:
                shared += 1
            del best[shared + 1:], pieces[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                n_bytes = len(word[end - 1].encode())
                top, n = -math.inf, 0
                for begin in range(max(0, end - self.longest), end):
                    score = self.scores.get(word[begin:end])
                    if score is not None and best[begin] + score > top:
                        top, n = best[begin] + score, pieces[begin] + 1
                if top == -math.inf:
                    top, n = best[end - 1] + n_bytes * self.byte, pieces[end - 1] + n_bytes
                best.append(top)
                pieces.append(n)
            above = word
            out.append(pieces[len(word)])
        return out


@lru_cache(maxsize=2)
def unigram_from(path: str) -> Unigram:
    """Pieces of a stored vocabulary. It lists them by falling frequency, which by Zipf's law is
    proportional to one over the rank."""
    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    whole = math.log(sum(1 / r for r in range(1, len(plain) + 1)))
    return Unigram({model.id_to_piece(i): -math.log(r) - whole for r, i in enumerate(plain, 1)})


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count words and tokens of every whole text.

    ``vocabulary_path`` is a SentencePiece model. Words end at ASCII white space, and a word's first piece may
    hold the mark of a word's start. Returns doc_id, n_words, n_tokens and longest_word (in tokens). A null
    or empty text has none; repeated rows are counted alike; other columns are ignored; an empty table
    gives an empty one. One pass without a shuffle.
    """

    def count(batches):
        model = unigram_from(vocabulary_path)
        for batch in batches:
            for lo, hi, data, offsets in ta.slices(batch.column(1)):
                starts, ends, first = ta.spans(data, offsets, ta.IN_WORD)
                keys, where, which = np.unique(ta.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
                numbers = [model.known.get(k) for k in keys.tolist()]
                raw, a, b = data.tobytes(), starts[where].tolist(), ends[where].tolist()
                new = sorted((WORD_START + raw[a[i]:b[i]].decode(), i) for i, n in enumerate(numbers) if n is None)
                for (_, i), n in zip(new, model.counts([w for w, _ in new])):
                    numbers[i] = n
                    if len(model.known) < KNOWN_WORDS:
                        model.known[int(keys[i])] = n
                tokens = np.array(numbers, np.int64)[which]
                most = np.zeros(hi - lo, np.int64)
                np.maximum.at(most, ta.owners(first), tokens)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], pa.array(np.diff(first)), pa.array(ta.per_text(tokens, first)), pa.array(most)],
                    ["doc_id", "n_words", "n_tokens", "longest_word"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(count, "doc_id long, n_words long, n_tokens long, longest_word long")
