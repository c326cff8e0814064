"""Exact, near and passage duplicates against brute force."""

import re

import xxhash

from corpus_pipeline import without_exact_duplicates, without_near_duplicates
from cellforge.llm import substring_dedup
from cellforge.llm.components import component_roots
from cellforge.llm.exact_dedup import exact_duplicates
from cellforge.llm.near_dedup import fingerprint_links, near_duplicates
from cellforge.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string, fingerprint string, key int"
SPACE = r"[\x20\x09-\x0D]+"


def docs(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, text, "x", 1) for k, text in texts], SCHEMA)


def fingerprint(text, size=4):
    words = [w for w in re.split(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[k:k + size]) for k in range(len(words) - size + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (bits >> 63 << 64)


def test_exact_duplicates_keep_the_longest_then_the_first(spark):
    texts = [(5, "a b"), (2, "a  b"), (3, "a\tb"), (1, "ab"), (7, "a b"), (8, None), (9, ""), (10, " \n"),
             (11, "same"), (11, "same"), (None, "a  b"), (12, "x" * 300000), (13, "x" * 300000 + "y")]
    got = exact_duplicates(docs(spark, texts)).collect()
    keep = {r.doc_id: (r.keep_id, r.group_size) for r in got}
    assert len(got) == len(texts)
    assert keep[5] == keep[2] == keep[3] == keep[1] == (2, 5)
    assert keep[7] == (7, 1) and keep[12] == (12, 1) and keep[13] == (13, 1)
    assert keep[8] == keep[9] == keep[10] == (10, 3)
    assert sum(r.kept for r in got if r.doc_id == 11) == 1


def test_near_duplicates_against_brute_force(spark):
    base = " ".join(f"w{k * k % 97}" for k in range(120))
    texts = [(k, base.replace(f"w{k}", "changed", 1)) for k in range(40)]
    texts += [(100, None), (101, ""), (102, "One two"), (103, "one\n TWO"), (104, "É"), (104, "É"), (105, "z" * 9999)]
    got = near_duplicates(docs(spark, texts), 4, 4).collect()
    prints = {k: fingerprint(text) for k, text in texts}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (2 ** 64 - 1)).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert len(got) == len(texts)
    assert all((r.fingerprint, r.component_id) == (prints[r.doc_id], group[r.doc_id]) for r in got)


def test_links_do_not_depend_on_the_number_of_segments(spark):
    values = [((k * 0x9E3779B97F4A7C15) ^ (1 << k % 64) ^ (1 << k * 7 % 64)) % 2 ** 63 for k in range(40) for _ in "ab"]
    values = sorted({v ^ (sum(1 << (v + j * 11) % 63 for j in range(n))) for v in values for n in range(6)})
    near = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for segments in (2, 3, 5):
        assert {tuple(r) for r in fingerprint_links(table, 4, segments).collect()} == near


def test_components_of_chains_and_loops(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(70, 60), (60, 65), (9, 9)], "a long, b long")
    assert {r.node: r.root for r in component_roots(links).collect()} == {
        **{k: 0 for k in range(1, 41)}, 65: 60, 70: 60}


def test_repeated_passages_against_brute_force(spark):
    passage = [f"p{k}" for k in range(70)]
    texts = [(1, ["a"] * 3 + passage + ["b"]), (2, passage[10:] + ["c"]), (3, passage[:49]), (4, ["same"] * 130),
             (5, ["same"] * 60 + ["d"]), (6, passage[:50]), (7, None), (8, [])]
    rows = [(k, None if words is None else " \n".join(words)) for k, words in texts]
    got = {r.doc_id: r for r in remove_repeats(docs(spark, [*rows, (None, " ".join(passage))])).collect()}
    first = {}
    for k, words in texts:
        for at in range(len(words or []) - 49):
            first.setdefault(tuple(words[at:at + 50]), k)
    for k, words in texts:
        gone = {j for at in range(len(words or []) - 49) if first[tuple(words[at:at + 50])] < k for j in range(at, at + 50)}
        assert got[k].n_removed == len(gone)
        assert got[k].kept == " ".join(w for j, w in enumerate(words or []) if j not in gone)
    assert got[None].n_removed == 0


def without_repeats(texts, size=50):
    """What stays of (doc_id, words) without the passages of documents with a smaller doc_id."""
    first, kept = {}, {}
    for k, words in texts:
        for at in range(len(words) - size + 1):
            first.setdefault(tuple(words[at:at + size]), k)
    for k, words in texts:
        gone = {j for at in range(len(words) - size + 1) if first[tuple(words[at:at + size])] < k for j in range(at, at + size)}
        kept[k] = " ".join(w for j, w in enumerate(words) if j not in gone)
    return kept


def test_a_passage_of_most_documents_is_indexed_once(spark, monkeypatch):
    search = substring_dedup._search

    def counted(window):
        inner = search(window)

        def run(frame):
            if len(frame) > 200:
                raise ValueError(f"{len(frame)} stretches in one task")
            return inner(frame)
        return run

    monkeypatch.setattr(substring_dedup, "_search", counted)
    licence = [f"p{k}" for k in range(70)]
    texts = [(k, [f"a{k}x{j}" for j in range(45)] + licence + [f"b{k}x{j}" for j in range(45)]) for k in range(1500)]
    got = {r.doc_id: r.kept for r in remove_repeats(docs(spark, [(k, " ".join(words)) for k, words in texts])).collect()}
    assert got == without_repeats(texts)


def test_common_passages_with_variants_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_STRETCHES", 20)
    form = [f"p{k}" for k in range(90)]
    texts = [(k, [f"a{k}"] * (k % 3) + form[k % 7:40] + [f"name{k // 2}"] + form[40:90 - k % 5] + [f"b{k}"] * 9) for k in range(120)]
    texts += [(200 + k, ["same"] * (50 + k)) for k in range(40)]
    got = {r.doc_id: r.kept for r in remove_repeats(docs(spark, [(k, " ".join(words)) for k, words in texts])).collect()}
    assert got == without_repeats(texts)


def test_stages_judge_rows_whose_ids_are_missing_or_repeated(spark):
    long, other, third = (" ".join(f"{c}{k * k % 97}" for k in range(120)) for c in "wvu")
    rows = [(1, long), (2, long.upper()), (2, other), (None, long.upper() + " "), (None, third), (None, third.upper()),
            (None, " " + third), (3, third.upper() + "  "), (4, "once"), (4, "once")]
    table = spark.createDataFrame([(k, text, "en", "web", len(text)) for k, text in rows],
                                  "doc_id long, text string, lang string, source string, n_chars int")
    exact = without_exact_duplicates(spark, table, "")
    assert sorted(r.text.strip() for r in exact.collect()) == sorted({text.strip() for _, text in rows})
    near = {(r.doc_id, r.text.strip()) for r in without_near_duplicates(spark, exact, "").collect()}
    assert near == {(1, long), (2, other), (3, third.upper()), (4, "once")}


def test_empty_tables(spark):
    none = docs(spark, [])
    assert exact_duplicates(none).count() == near_duplicates(none, 4, 4).count() == remove_repeats(none).count() == 0
