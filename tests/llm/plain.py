"""Plain, slow versions of the corpus operators, one document at a time."""

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def without_earlier_windows(rows, items, length):
    """For each document: items, marks of removed items. Rows are (number, text)."""
    least = {}
    for number, text in rows:
        own = items(text or "")
        for at in range(len(own) - length + 1):
            key = tuple(own[at:at + length])
            least[key] = min(number, least.get(key, number))
    for number, text in rows:
        own = items(text or "")
        gone = [False] * len(own)
        for at in range(len(own) - length + 1):
            if least[tuple(own[at:at + length])] < number:
                gone[at:at + length] = [True] * length
        yield number, own, gone


def benchmark_hits(rows, items, window):
    """For each document: words, words hit, sorted ids of the items found."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    phrases = {}
    for item, text in items:
        words = tuple(PLAIN_WORD.findall((text or "").translate(lower)))
        for at in range(max(1, len(words) - window + 1) if words else 0):
            phrases.setdefault(words[at:at + window], set()).add(str(item))
    lengths = {len(p) for p in phrases}
    for number, text in rows:
        words = tuple(PLAIN_WORD.findall((text or "").translate(lower)))
        hit, found = set(), set()
        for n in lengths:
            for at in range(len(words) - n + 1):
                if words[at:at + n] in phrases:
                    hit.update(range(at, at + n))
                    found |= phrases[words[at:at + n]]
        yield number, len(words), len(hit), sorted(found)


def quality_counts(text):
    """Words, characters in words, symbols, repeated lines, words in repeated windows of 8."""
    words = WORD.findall(text or "")
    seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def middle_moved(number, text, seed=7, spm=50):
    """Lines, form, characters of prefix and middle, new text."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if number is None else number}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < spm:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def source_differences(rows, min_docs, top):
    """Rows are (lang, source, text)."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for row in rows:
        lang, source, text = (x or "" for x in row)
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate({c: c + 32 for c in range(65, 91)}))
        groups[lang].add(source)
        docs[lang].update(set(words))
        counts[lang, source].update(words)
    out = []
    for lang, sources in groups.items():
        kept = [w for w, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 1000000000 * (count[w] + 5) // (total + 5 * len(kept)) for w in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(own[s][w] - own[o][w]) for w in kept), o.encode(), o) for o in sources - {s}]
            terms = [(whole[w] - own[s][w], w.encode(), w) for w in kept if counts[lang, s][w] and own[s][w] > whole[w]]
            out += [(lang, s, part, item, -value, i) for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])) for i, (value, _, item) in enumerate(found, 1)]
    return out


def without_boilerplate(pages, ratio, spare):
    """Each page's text without boilerplate. Pages are (host, text)."""
    lines = [(host or "", frozenset(x.strip(" ") for x in (text or "").split("\n")) - {""}) for host, text in pages]
    distinct = defaultdict(set)
    for host, own in lines:
        distinct[host].add(own)
    on = {host: Counter(x for own in sets for x in own) for host, sets in distinct.items()}
    for host, text in pages:
        host, kept = host or "", (text or "").split("\n")
        kept = [x for x in kept if not x.strip(" ") or on[host][x.strip(" ")] - spare <= ratio * len(distinct[host])]
        yield None if text is None else "\n".join(kept)
