"""Quality rules, source divergence and clustering against plain versions on small tables."""

import random
from collections import Counter

import numpy as np

from brute import clusters, divergence, text_measures, write_table
from cellforge.llm import queries
from cellforge.llm.clustering import cluster_vectors, hilbert_keys
from cellforge.llm.divergence import audit_sources
from cellforge.llm.quality import judge_quality
from cellforge.llm.transducer import Transducer

DOCS = "doc_id long, text string, lang string, source string, host string, rank int"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))


def odd_texts():
    texts = [None, "", " \n\t", "one", "one two one two one two", "a b c\n\na b c\r\na b c\n", "Ünï çødé 漢字 # * | <>\x0b$%&",
             "x" * 200_000, "same words here " * 40_000, "tail space  wide", prose(1, 90), prose(1, 90)]
    return [(k, text, "en", f"s{k % 2}", "h", 7) for k, text in enumerate(texts)] + [(None, prose(2, 60), None, None, "h", 7)] * 2


def test_quality_measures_of_odd_texts(spark, scratch):
    rows = odd_texts()
    got = queries.document_quality(spark, write_table(spark, scratch, "documents", rows, DOCS)).collect()
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got)
    assert found == Counter((row[0], *text_measures(row[1])) for row in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed)


def test_common_lines_go_and_depleted_documents_are_rejected(spark):
    banner = f"{prose(999, 40)} edition "
    rows = [(k, f"{prose(k, 70)}\n{banner.upper() if k % 2 else banner}{k}\nend", "en", "news", "", 0) for k in range(40)]
    rows += [(100 + k, f"{prose(k, 20)}\n{banner}{k}", "en", "news", "", 0) for k in range(3)]
    # On another host the line is rare, and copies of a document are no reason to drop its lines.
    rows += [(200 + k, f"{prose(k, 70)}\n{banner}{k}", "en", None, "", 0) for k in range(9)]
    rows += [(300 + k, prose(300, 80) + "\nlast words", "en", "copies", "", 0) for k in range(50)]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[k].kept and got[k].text == prose(k, 70) for k in range(40))
    assert all(not got[100 + k].kept and not got[100 + k].base_failed for k in range(3))
    assert all(r.kept and r.text == text for k, text, *_ in rows[43:] for r in [got[k]])
    hosts = judge_quality(spark.createDataFrame(rows, DOCS).drop("host"), most_texts=100)
    assert hosts.where("n_common_words > 0").count() == 0


def test_source_divergence(spark, scratch):
    rng = random.Random(3)
    words = ["The", "the", "été", "漢字", "a1b", "x-y", "zu", "İ", "ÉTÉ"] + [f"w{chr(97 + k)}" for k in range(20)]
    rows = [(k, " ".join(rng.choices(words[k % 4:], k=30)) + f" rare{'abcdefghij'[k % 10] * (k // 10)}",
             ["en", "de", None][k % 3], ["a", "b", "é", None, "hot", "hot"][k % 6], "h", 1) for k in range(120)]
    rows += [(200, None, "en", "silent", "h", 1), (201, "12 34", "xx", "one", "h", 1), (202, "few", "xx", "two", "h", 1), rows[5], rows[5]]
    got = queries.source_divergence(spark, write_table(spark, scratch, "documents", rows, DOCS)).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == divergence([row[1:4] for row in rows])


def test_divergence_does_not_depend_on_parts_and_chunks(spark, monkeypatch):
    docs = spark.createDataFrame([(prose(k % 7, 300), "en", f"s{k % 5}") for k in range(60)], "text string, lang string, source string")
    whole = {tuple(r) for r in audit_sources(docs).collect()}
    for name, value in (("PART_TERMS", 300), ("COUNTED_TERMS", 100), ("CHUNK_BYTES", 500), ("BLOCK_CELLS", 900)):
        monkeypatch.setattr(f"cellforge.llm.divergence.{name}", value)
    assert {tuple(r) for r in audit_sources(docs).collect()} == whole


def test_transducer_numbers_its_terms():
    rng = random.Random(5)
    for count in (0, 1, 2000):
        terms = sorted({bytes(rng.choices(b"ab\xc3\xa9", k=rng.randint(1, 9))) for _ in range(count)})
        automaton = Transducer.load(Transducer.build(terms).dump())
        place = {term: k for k, term in enumerate(terms)}
        asked = terms + [t + b"a" for t in terms] + [t[:-1] for t in terms] + [b"", b"zz"]
        assert automaton.ordinals(asked).tolist() == [place.get(term, -1) for term in asked]
    assert len(Transducer.build([b"tap", b"taps", b"top", b"tops"]).final) == 5


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_clusters(spark, scratch):
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(5, 64))
    good = [(k, (middles[k % 5] + rng.normal(size=64) * 0.1).astype(np.float32).tolist()) for k in range(700)]
    good += [(1000 + k, good[0][1]) for k in range(300)] + [(2000, [120_000.0, -120_000.0] + [0.0] * 62)]
    odd = [(3000, None), (3001, []), (3002, [1.0] * 63), (3003, [float("nan")] + [0.0] * 63), (3004, [None] + [0.0] * 63),
           (3005, [float("-inf")] * 64)]
    rows = [(k, v, "x", 1) for k, v in good + odd]
    folder = write_table(spark, scratch, "embeddings", rows, "vec_id long, embedding array<float>, cluster string, place int")
    got = queries.clustered_embeddings(spark, folder).collect()
    want = clusters(good)
    assert len(got) == len(want)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in got} == want
    inertia = Counter()
    for cluster, distance, _ in want.values():
        inertia[cluster] += distance
    assert all((r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values())) for r in got)


def test_few_vectors_and_empty_tables(spark):
    few = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (None, [3.0, 0.0])], "vec_id long, embedding array<double>")
    assert sorted((r.vec_id or 0, r.distance) for r in cluster_vectors(few, 8, 2, 2).collect()) == [(0, 0), (1, 0), (2, 0)]
    assert cluster_vectors(few.where("vec_id = 7"), 8, 2, 2).collect() == []
    none = spark.createDataFrame([], DOCS)
    assert judge_quality(none).collect() == audit_sources(none).collect() == []
