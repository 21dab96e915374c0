"""Plain versions of the corpus operators for small inputs: documents as {doc_id: text}."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

SPACE = r"[\x20\x09-\x0D]"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def near_duplicates(docs):
    """{doc_id: (n_shingles, component_id)}"""
    sets = {i: shingles(t) for i, t in docs.items()}
    holders = defaultdict(set)
    for i, s in sets.items():
        for x in s:
            holders[x].add(i)
    overlap = Counter(p for ids in holders.values() for p in combinations(sorted(ids), 2))
    component = {i: i for i in docs}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for (a, b), n in overlap.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
            low, high = sorted((root(a), root(b)))
            component[high] = low
    return {i: (len(sets[i]), root(i)) for i in docs}


def exact_copies(docs):
    """{doc_id: (keep_id, group_size, kept, digest)}"""
    groups = defaultdict(list)
    for i, t in docs.items():
        groups[re.sub(SPACE, "", t or "")].append(i)
    out = {}
    for content, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(docs[i] or ""), i))
        out |= {i: (keep, len(ids), i == keep, sha(content)) for i in ids}
    return out


def quality(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)"""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    n = len(words)
    failed = n < 50 or 100 * len(covered) > 50 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def without_repeats(docs, size=13):
    """{doc_id: (n_words, n_removed, digest of the rest)}"""
    words = {i: WORD.findall(t or "") for i, t in docs.items()}
    first = {}
    for i in sorted(docs):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k : k + size]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < i for j in range(size)}
        out[i] = len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def targets(sizes):
    """Target words by source from {source: size}, sharing the excess again and again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    out, open_, left = {}, set(order), sum(sizes.values())
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > 3 * sizes[s]}
        if not full:
            return out | {s: weight[s] * unit for s in open_}
        out |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_ -= full
    return out


PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return PLAIN_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def leaks(docs, items, size=10):
    """{doc_id: (n_words, n_hit, items)} for items [(item_id, text)]"""
    windows = defaultdict(set)
    for item, text in items:
        w = plain_words(text)
        n = min(size, len(w))
        for k in range(len(w) - n + 1) if n else ():
            windows[tuple(w[k : k + n])].add(item)
    out = {}
    for i, text in docs.items():
        w, hit, found = plain_words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        out[i] = len(w), len(hit), sorted(str(x) for x in found if x is not None)
    return out


def resample(docs, target):
    """{doc_id: (n_features, weight, score, rank)}"""

    def buckets(text):
        w = plain_words(text)
        return [zlib.crc32(" ".join(w[k : k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(w) - n + 1)]

    s = Counter(b for t in docs.values() for b in buckets(t))
    t = Counter(b for x in target for b in buckets(x))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000)))) for b in range(10_000)}
    out = {}
    for i, text in docs.items():
        found = buckets(text)
        weight = sum(gain[b] for b in found)
        h = int(sha(f"42:{i}")[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long = sorted((i for i in docs if len(plain_words(docs[i])) >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(long[: 5 * len(long) // 100], 1):
        out[i][3] = rank
    return {i: tuple(r) for i, r in out.items()}


def clusters(vectors, size=64, count=8, rounds=10):
    """{vec_id: (cluster, distance, cluster_inertia, inertia, centroid)} in plain integers"""
    good = lambda v: v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items() if good(v)}
    centroids = [whole[i] for i in sorted(whole, key=lambda i: sha(f"3:{i}"))[:count]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for again in range(rounds + 1):
        near = {i: min((distance(v, c), n) for n, c in enumerate(centroids)) for i, v in whole.items()}
        for n in range(len(centroids)) if again < rounds else ():
            own = [whole[i] for i in whole if near[i][1] == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    inertia = Counter()
    for d, n in near.values():
        inertia[n] += d
    return {i: (n, d, inertia[n], sum(inertia.values()), ",".join(map(str, centroids[n]))) for i, (d, n) in near.items()}
