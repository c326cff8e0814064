"""Plain versions of the operators, for tables of a few rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text):
    """Only A-Z change."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def write_table(spark, folder, name, rows, schema):
    """A table of a data folder, in several files."""
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def text_measures(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)"""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    times = Counter(zip(words, words[1:], words[2:]))
    repeated = {at + k for at in range(len(words) - 2) if times[tuple(words[at:at + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:k] for k, line in enumerate(lines)), len(repeated))


def divergence(docs, least_docs=10):
    """Rows of (lang, source, part, item, value, rank) for (text, lang, source)."""
    held, used = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text or ""))
        held[lang or ""].update(set(terms))
        used[lang or "", source or ""].update(terms)
    distance = lambda a, b: (a - b) ** 2 // (a + b)
    rows = set()
    for lang in held.keys() | {lang for lang, _ in used}:
        kept = [t for t, n in held[lang].items() if n >= least_docs]
        sources = [s for of, s in used if of == lang]

        def chances(times):
            total = sum(times[t] for t in kept)
            return [1 + 10 ** 9 * (times[t] + 2) // (total + 2 * len(kept)) for t in kept]

        p = {s: chances(used[lang, s]) for s in sources}
        q = chances(sum((used[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(map(distance, p[s], p[o])), o) for o in sources if o != s]
            terms = [(-distance(a, b), t) for a, b, t in zip(p[s], q, kept) if a > b and used[lang, s][t]]
            for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda r: (r[0], r[1].encode()))[:10])):
                found = sorted(found, key=lambda r: (r[0], r[1].encode()))
                rows |= {(lang, s, part, item, -value, k + 1) for k, (value, item) in enumerate(found)}
    return rows


def clusters(vectors, count=8, rounds=10):
    """vec_id -> (cluster, distance, digest of the centroid) for (vec_id, components)."""
    ids = [k for k, _ in vectors]
    table = np.array([[int(np.floor(1024 * float(x))) for x in v] for _, v in vectors], object)
    centroids = table[sorted(range(len(ids)), key=lambda k: sha256(f"3:{ids[k]}"))[:count]].copy()
    for step in range(rounds + 1):
        distance = np.stack([((table - c) ** 2).sum(axis=1) for c in centroids])
        nearest = distance.argmin(axis=0)
        for k in set(nearest) if step < rounds else ():
            centroids[k] = table[nearest == k].sum(axis=0) // int((nearest == k).sum())
    return {k: (int(c), int(d), sha256(",".join(map(str, centroids[c]))))
            for k, c, d in zip(ids, nearest, distance.min(axis=0))}
