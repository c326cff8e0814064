"""The ready-made queries: every column on a small folder of tables."""

import re
import zlib
from collections import Counter, defaultdict

import pytest

from brute import WORD, sha256, write_table
from cellforge.llm import queries

DOCS = "doc_id long, text string, lang string, source string, key int, size string, kept boolean"
# Made-up texts: copies that differ in white space, null, empty, long, repeated words and a made-up password.
TEXTS = ["One two three", "One  two three", "one two three", None, "", " \n", "é 漢字 🙂", "x" * 50_000, "w " * 3000,
         "password = abcdefghijkl1234", "One two\tthree "] + [f"text {k} of {k * k} words" for k in range(60)]


@pytest.fixture(scope="module")
def rows():
    return [(k, text, "en", ["a", "b", "a", None][k % 4], 1, "x", True) for k, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    return write_table(spark, str(tmp_path_factory.mktemp("tables")), "documents", rows, DOCS)


def test_exact_duplicates(spark, folder, rows):
    groups = defaultdict(list)
    for k, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), k))
    want = {(k, min(group)[1], len(group), k == min(group)[1], sha256(plain)) for plain, group in groups.items() for _, k in group}
    got = queries.exact_duplicate_documents(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_shards(spark, folder, rows):
    got = queries.sharded_documents(spark, folder).collect()
    texts = {k: (text or "").encode() for k, text, *_ in rows}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {k: (len(t) + 1, zlib.crc32(t)) for k, t in texts.items()}
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.law == "rows" and r.grown_shard is None
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_mix(spark, folder, rows):
    got = {r.doc_id: r for r in queries.mixed_documents(spark, folder).collect()}
    sizes = {k: len(WORD.findall(text or "")) for k, text, *_ in rows}
    source = {k: row[3] for k, row in enumerate(rows)}
    total, taken = Counter(), Counter()
    for k, size in sizes.items():
        total[source[k]] += size
        taken[source[k]] += got[k].taken
    # Shares of 5, 2 and 1; what is cut off at three times a source's size goes to the others.
    weights, target, left = {"a": 5, "b": 2, None: 1}, {}, sum(total.values())
    while True:
        level = left / sum(w for s, w in weights.items() if s not in target)
        full = [s for s in weights if s not in target and weights[s] * level > 3 * total[s]]
        if not full:
            break
        for s in full:
            target[s] = 3 * total[s]
            left -= target[s]
    target |= {s: w * level for s, w in weights.items() if s not in target}
    for k, r in got.items():
        assert (r.size, r.source_size) == (sizes[k], total[source[k]]) and r.target == pytest.approx(target[source[k]])
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
    assert all(abs(taken[s] - target[s]) <= max(size for k, size in sizes.items() if source[k] == s) for s in target)


def test_secrets(spark, folder):
    got = {r.doc_id: r for r in queries.document_secrets(spark, folder).collect()}
    assert len(got) == len(TEXTS)
    assert (got[9].n_assign, got[9].n_access, got[9].n_hex, got[9].base_sha256) == (1, 0, 0, sha256("assign:0:27"))
    assert all(r.base_sha256 == sha256("") and not r.n_hex for k, r in got.items() if k != 9)


def test_near_duplicates_and_passages_cover_every_document(spark, folder, rows):
    near = {r.doc_id: r for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in near.values())
    assert near[0].component_id == near[1].component_id == near[2].component_id == near[10].component_id
    assert {near[k].fingerprint for k in (3, 4, 5)} == {"0" * 16}
    kept = {r.doc_id: r for r in queries.documents_without_repeats(spark, folder).collect()}
    for k, text, *_ in rows:
        words = WORD.findall(text or "")
        assert (kept[k].n_words, kept[k].n_removed, kept[k].kept_sha256) == (len(words), 0, sha256(" ".join(words)))
