"""Plain Python statements of what the corpus operators return, for comparison on small tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

SPACE = re.compile(r"[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def copies(rows):
    """(doc_id, text) rows to {doc_id: (keep_id, group size, kept, digest)}; ids are unique."""
    norm = {i: SPACE.sub(" ", t or "") for i, t in rows}
    groups = defaultdict(list)
    for i, t in norm.items():
        groups[t].append(i)
    return {i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
            for i, t in norm.items()}


def statistics(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of a text."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def phrase_places(text, phrases):
    """n_words, number of places, first, last and labels of phrases in a text."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    places, labels = [], set()
    for phrase, label in phrases.items():
        p = phrase.split()
        for i in range(len(words) - len(p) + 1):
            if words[i:i + len(p)] == p:
                places.append(i)
                labels.add(label)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))


def targets(sizes, weights, share, most):
    """{source: words} to {source: target}, by handing out the excess again and again."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, set(order)
    budget = share * sum(sizes.values())
    while left:
        rest = budget - sum(full.values())
        target = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        above = {s for s in left if target[s] > most * sizes[s]}
        if not above:
            return full | target
        full |= {s: most * sizes[s] for s in above}
        left -= above
    return full


def shingles(text):
    """Set of distinct five-word shingles; a shorter text is one shingle."""
    words = WORD.findall(lower_ascii(text))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def components(rows):
    """(doc_id, text) rows to {doc_id: (set size, smallest id reachable by links)}, comparing all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def crc(text):
    return zlib.crc32((text or "").encode())
