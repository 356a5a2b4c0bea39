"""Remove byte strings that an earlier document already has, with a sorted suffix array.

Method: deep-shallow sorting. A multikey sort orders suffixes by their first bytes; groups
that still agree there are put in order by a blind trie, which compares each suffix with only one
other. In the sorted order equal strings are neighbours. Sorting is spread over shards: suffixes
that can have a string in common always meet in one shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm import text_arrays as ta
from quotaflow.llm.repeats import Windows, pieces_of, without_repeats

# Eight bytes each.
SHALLOW_WORDS = 4


class Branch:
    """A node of a blind trie: the depth at which its suffixes differ, and a child for each byte."""

    __slots__ = ("depth", "children")

    def __init__(self, depth: int, children: dict):
        self.depth = depth
        self.children = children


def blind_trie_order(strings: list[bytes]) -> list[list[int]]:
    """Positions of equal strings together, in the order of the strings, all of one length."""
    length = len(strings[0])
    numbers = [int.from_bytes(s, "big") for s in strings]
    root: Branch | list[int] = [0]
    for i in range(1, len(strings)):
        s, node = strings[i], root
        while type(node) is Branch:
            node = node.children.get(s[node.depth]) or next(iter(node.children.values()))
        other = node[0]
        shared = length - ((numbers[i] ^ numbers[other]).bit_length() + 7) // 8
        if shared == length:
            node.append(i)
            continue
        above, node = None, root
        while type(node) is Branch and node.depth < shared:
            above, node = node, node.children[s[node.depth]]
        if type(node) is Branch and node.depth == shared:
            node.children[s[shared]] = [i]
            continue
        split = Branch(shared, {strings[other][shared]: node, s[shared]: [i]})
        if above is None:
            root = split
        else:
            above.children[s[above.depth]] = split
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if type(node) is Branch:
            stack.extend(node.children[b] for b in sorted(node.children, reverse=True))
        else:
            out.append(node)
    return out


def suffix_order(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes at ``at`` by their first ``length`` bytes.

    Returns the order and, for each place in it, whether it begins a new string.
    """
    words = -(-length // 8)
    padded = np.concatenate([data, np.zeros(8 * words, np.uint8)])
    keys = np.empty((len(at), words), np.uint64)
    for j in range(words):
        column = np.ndarray((len(data) + 1,), ">u8", padded.data, offset=8 * j, strides=(1,))[at].astype(np.uint64)
        spare = 8 * max(0, 8 * (j + 1) - length)
        keys[:, j] = column >> np.uint64(spare) << np.uint64(spare)
    order, new = np.arange(len(at)), np.zeros(len(at), bool)
    new[:1] = True
    for j in range(min(SHALLOW_WORDS, words)):
        # One level of the multikey sort: all groups that agree so far are sorted by their next bytes.
        group = np.cumsum(new)
        order = order[np.lexsort((keys[order, j], group))]
        new[1:] |= keys[order[1:], j] != keys[order[:-1], j]
    heads = np.flatnonzero(new)
    same = (keys[order] == keys[order[heads[np.cumsum(new) - 1]]]).all(1)
    edges = np.append(heads, len(order))
    for g in np.flatnonzero(~np.logical_and.reduceat(same, heads)) if len(heads) else ():
        k, group = edges[g], order[edges[g]:edges[g + 1]].copy()
        raw, size = keys[group].astype(">u8").tobytes(), 8 * words
        for equal in blind_trie_order([raw[i:i + size] for i in range(0, len(raw), size)]):
            new[k] = True
            order[k:k + len(equal)] = group[equal]
            k += len(equal)
    return order, new


def in_earlier_document(anchors, ids, data, offsets, length: int) -> np.ndarray:
    """Mark the strings of ``length`` bytes whose document isn't the smallest that has them.

    Equal runs are sorted once. A run that shares its anchor with no different run needs no sorting.
    """
    content = np.concatenate([ta.span_hashes(piece, at[:-1], at[1:]) for _, _, piece, at in ta.cut(data, offsets)])
    order = np.lexsort((content, anchors))
    new_anchor = np.append(True, anchors[order[1:]] != anchors[order[:-1]])
    new = np.append(True, content[order[1:]] != content[order[:-1]]) | new_anchor
    run = np.empty(len(order), np.int64)
    run[order] = np.cumsum(new) - 1
    least = np.minimum.reduceat(ids[order], np.flatnonzero(new))
    one_of = order[new]
    n_runs = np.bincount(np.cumsum(new_anchor)[new] - 1)
    mixed = one_of[np.repeat(n_runs > 1, n_runs)]

    n = np.diff(offsets) - length + 1
    first = np.concatenate([[0], np.cumsum(n)])
    owner = np.repeat(least[run[one_of]], n[one_of])
    begins = np.concatenate([[0], np.cumsum(n[one_of])])
    if len(mixed):
        # Only the distinct runs are sorted, each on behalf of the smallest document that has it.
        part = pieces_of(data, offsets[mixed], offsets[mixed + 1])
        at = ta.windows(np.concatenate([[0], np.cumsum(np.diff(offsets)[mixed])]), length)
        documents = np.repeat(least[run[mixed]], n[mixed])
        sorted_, starts = suffix_order(part, at, length)
        smallest = np.minimum.reduceat(documents[sorted_], np.flatnonzero(starts))
        found = np.empty(len(at), np.int64)
        found[sorted_] = smallest[np.cumsum(starts) - 1]
        owner[np.repeat(np.repeat(n_runs > 1, n_runs), n[one_of])] = found
    within = np.arange(int(first[-1])) - np.repeat(first[:-1], n)
    return np.repeat(ids, n) > owner[np.repeat(begins[run], n) + within]


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = 50) -> DataFrame:
    """Drop every byte covered by ``length`` bytes that also start in a document with a smaller number.

    Returns doc_id, n_bytes, removed (array of start and end, in bytes of the UTF-8 text) and kept
    (the remaining bytes, which may cut a character). Strings are judged on the texts as given and
    never cross documents. A null text is empty; rows that share a document number never remove
    each other's bytes, and rows without one come last; other columns are ignored; an empty table gives an empty one.
    """
    unit = Windows(length, max(1, length // 3), False)
    out = without_repeats(docs, id_col, text_col, unit, in_earlier_document)
    return out.select("doc_id", F.col("n_items").alias("n_bytes"), "removed", "kept")
