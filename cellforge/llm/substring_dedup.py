"""Passages that repeat across documents, found with an FM-index per shard."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import MAP_BITS, hash_map, saved
from .fm_index import FMIndex
from .hashing import xxh64_slices
from .words import Words, find_words, in_steps

# Words in the piece of a window that decides its shard.
ANCHOR_WORDS = 8
# Windows in a stretch, at most; longer ones are cut.
STRETCH_WINDOWS = 400
# Stretches indexed together by one task.
SHARD_STRETCHES = 8000


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _chained(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values, in their order."""
    def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        both = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xC2B2AE3D27D4EB4F)
        return both ^ (both >> np.uint64(29))

    size, span, done, out = len(values) - width + 1, 1, 0, np.zeros(len(values) - width + 1, np.uint64)
    while True:
        if width & span:
            out, done = joined(out, values[done:done + size]), done + span
        if done == width:
            return out
        values, span = joined(values[:-span], values[span:]), 2 * span


class Windows(NamedTuple):
    """The windows of several texts: text, first word, anchor and hash of each."""

    text: np.ndarray
    place: np.ndarray
    anchor: np.ndarray
    hash: np.ndarray

    def where(self, kept: np.ndarray) -> Windows:
        return Windows(*(column[kept] for column in self))


def find_windows(words: Words, window: int) -> Windows:
    """Every ``window`` consecutive words of a text.

    A window's anchor is the lowest hash of ``ANCHOR_WORDS`` consecutive words
    in it.  It depends on the window's words alone, so equal windows share it.
    """
    if len(words.starts) < window:
        none = np.zeros(0, np.int64)
        return Windows(none, none, none, none)
    hashes = xxh64_slices(words.data, words.starts, words.ends, 0)
    grams = np.zeros(len(hashes) - ANCHOR_WORDS + 1, np.uint64)
    for k in range(ANCHOR_WORDS):
        grams = (grams ^ hashes[k:k + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    anchor = _sliding_min(grams, window - ANCHOR_WORDS + 1).view(np.int64)
    text = np.repeat(np.arange(len(words.count)), words.count)[:len(anchor)]
    last = np.repeat(np.arange(len(words.count)), words.count)[window - 1:]
    return Windows(text, np.arange(len(anchor)), anchor, _chained(hashes, window).view(np.int64)).where(text == last)


def stretches(windows: Windows, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, last word, anchor) of stretches that cover all ``windows``.

    A stretch holds consecutive windows with one anchor.
    """
    text, place, anchor, _ = windows
    begins = np.ones(len(place), bool)
    begins[1:] = (np.diff(place) != 1) | (np.diff(anchor) != 0) | (np.diff(text) != 0)
    run = np.arange(len(place)) - np.maximum.accumulate(np.where(begins, np.arange(len(place)), 0))
    start = np.flatnonzero(run % STRETCH_WINDOWS == 0)
    stop = np.append(start[1:], len(place))[:len(start)] - 1
    return text[start], place[start], place[stop] + window - 1, anchor[start]


def _bits(hashes: DataFrame, name: str) -> np.ndarray:
    """The bit map of the long column ``name``, in one piece."""
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for bucket, piece in hash_map(hashes, name).collect():
        bits[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(piece, np.uint8)
    return bits


def _is_in(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes % MAP_BITS
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


class Shared(NamedTuple):
    """Bit maps that tell which windows are indexed, and where."""

    anchors: np.ndarray   # anchors in more than one document
    mixed: np.ndarray     # those whose stretches differ
    windows: np.ndarray   # of these, the windows in more than one document
    wide: np.ndarray      # and the anchors with more such windows than a shard takes

    def choose(self, found: Windows) -> Windows:
        found = found.where(_is_in(self.anchors, found.anchor))
        mixed = _is_in(self.mixed, found.anchor)
        repeated = ~mixed | _is_in(self.windows, found.hash)
        found, mixed = found.where(repeated), mixed[repeated]
        return found._replace(anchor=np.where(mixed & _is_in(self.wide, found.anchor), found.hash, found.anchor))


def _with_windows(docs: DataFrame, window: int, rows: Callable, schema: str) -> DataFrame:
    """What ``rows`` (of a frame's slice, its words and windows) returns for all texts of ``docs``."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for begin, step in in_steps([t.encode() if t else b"" for t in frame["text"]]):
                words = find_words(step)
                yield rows(frame.iloc[begin:begin + len(step)], words, find_windows(words, window))

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInPandas(read, schema)


def _ids(frame: pd.DataFrame, text: np.ndarray) -> np.ndarray:
    return frame["doc_id"].astype("Int64").to_numpy()[text]


def _shared_anchors(docs: DataFrame, window: int) -> DataFrame:
    """(anchor, n, mixed) of the anchors in more than one document, and whether their stretches differ."""
    def rows(frame: pd.DataFrame, words: Words, found: Windows) -> pd.DataFrame:
        text, first, last, anchor = stretches(found, window)
        sizes = last - first - window + 2
        content = np.add.reduceat(found.hash, np.cumsum(sizes) - sizes) if len(sizes) else sizes
        return pd.DataFrame({"doc_id": _ids(frame, text), "anchor": anchor, "content": content})

    return (_with_windows(docs, window, rows, "doc_id long, anchor long, content long").groupBy("anchor")
            .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"),
                 (F.min("content") < F.max("content")).alias("mixed"))
            .where("low < high").select("anchor", "n", "mixed"))


def _repeated_windows(docs: DataFrame, window: int, anchors: np.ndarray) -> DataFrame:
    """(hash, anchor) of the windows with one of these anchors that more than one document has."""
    def rows(frame: pd.DataFrame, words: Words, found: Windows) -> pd.DataFrame:
        found = found.where(_is_in(anchors, found.anchor))
        return pd.DataFrame({"doc_id": _ids(frame, found.text), "hash": found.hash, "anchor": found.anchor})

    return (_with_windows(docs, window, rows, "doc_id long, hash long, anchor long").groupBy("hash", "anchor")
            .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("hash", "anchor"))


def _stretches_of(docs: DataFrame, window: int, shared: Shared) -> DataFrame:
    """(doc_id, text_key, first, anchor, words) of the stretches of shared windows."""
    def rows(frame: pd.DataFrame, words: Words, found: Windows) -> pd.DataFrame:
        text, first, last, anchor = stretches(shared.choose(found), window)
        slices = zip(words.starts[first].tolist(), words.ends[last].tolist())
        return pd.DataFrame({
            "doc_id": _ids(frame, text), "text_key": frame["text_key"].to_numpy()[text],
            "first": first - words.first[text], "anchor": anchor,
            "words": pd.Series([words.data[a:b].decode() for a, b in slices], dtype=object)})

    return _with_windows(docs, window, rows, "doc_id long, text_key long, first int, anchor long, words string")


def _search(window: int):
    def search(frame: pd.DataFrame) -> pd.DataFrame:
        """Where each window of the shard's stretches occurs first."""
        counts = frame["words"].str.count(" ").to_numpy() + 1
        numbers, vocabulary = pd.factorize(np.array(" ".join(frame["words"]).split(" "), object))
        ends = np.cumsum(counts + 1) - 1
        starts = ends - counts
        symbols = np.zeros(ends[-1] + 1, np.int64)
        is_word = np.ones(len(symbols), bool)
        is_word[ends] = False
        symbols[is_word] = numbers + 1
        index = FMIndex(symbols, len(vocabulary) + 1, window)
        owner = np.repeat(frame["low_id"].to_numpy(), counts + 1)
        first_doc = np.minimum.reduceat(owner[index.order], index.run_starts)
        found = [(text, place, first_doc[run]) for text, place, run in index.runs(starts, ends, symbols)]
        text, place, low = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((place, text))
        text, place, low = text[order], place[order], low[order]
        begins = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(low) != 0)])
        return pd.DataFrame({
            "anchor": frame["anchor"].to_numpy()[text[begins]], "piece": frame["piece"].to_numpy()[text[begins]],
            "at": place[begins], "windows": np.diff(np.append(begins, len(text))), "first_id": low[begins]})
    return search


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, text_key, spans) of the documents that repeat an earlier one.

    spans holds the word ranges (from, to) covered by windows of ``window``
    words that also start in a document with a smaller doc_id.

    Every window is sent to the shard of its anchor, where all its copies
    meet, so each shard is searched only for its own text.  Anchors that occur
    in one document alone are left out first, by a bit map of at most 8 MiB.

    Around a shared passage each document has words of its own, which would
    give it stretches of its own at the passage's edges.  So where the
    stretches of an anchor differ, only windows that more than one document has
    are indexed; what is left of the passage is the same everywhere.  That
    takes one narrow row per window of such stretches, however common they are.

    A shard indexes each distinct stretch once, with the smallest doc_id that
    has it, and streams the stretches through the index.  An anchor with more
    windows than a shard takes, as in a form filled in differently, is split:
    its windows go to shards by their own hash.
    """
    anchors = saved(_shared_anchors(docs, window))
    mixed = _bits(anchors.where("mixed"), "anchor")
    windows = saved(_repeated_windows(docs, window, mixed))
    wide = saved(windows.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > SHARD_STRETCHES))
    shared = Shared(_bits(anchors, "anchor"), mixed, _bits(windows, "hash"), _bits(wide, "anchor"))
    indexed = sum(table.agg(F.sum("n")).first()[0] or 0 for table in (anchors, wide))
    shards = 1 + indexed // SHARD_STRETCHES
    found = _stretches_of(docs, window, shared).withColumn("piece", F.xxhash64("words"))
    distinct = (found.groupBy("anchor", "piece", "words").agg(F.min("doc_id").alias("low_id"))
                .na.fill(np.iinfo(np.int64).max, ["low_id"])
                .withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))))
    runs = distinct.groupBy("shard").applyInPandas(
        _search(window), "anchor long, piece long, at int, windows int, first_id long")
    span = F.struct((F.col("first") + F.col("at")).alias("from"),
                    (F.col("first") + F.col("at") + F.col("windows") + (window - 1)).alias("to"))
    return (found.select("doc_id", "text_key", "first", "anchor", "piece").join(runs, ["anchor", "piece"])
            .where("first_id < doc_id").groupBy("doc_id", "text_key").agg(F.collect_list(span).alias("spans")))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept, the text that stays.

    A word goes if a window of ``window`` consecutive words covers it that
    also starts in a document with a smaller doc_id.  Words that stay are
    joined by single spaces.  A null text counts as empty.  Documents without
    doc_id keep all words and take none from others; repeated rows are judged
    alike.  Other columns are ignored.
    """
    @F.pandas_udf("n_words long, n_removed long, kept string")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, ranges in zip(texts, spans):
            words = text.encode().split() if text else []
            stays = np.ones(len(words), bool)
            for span in (ranges if ranges is not None else ()):
                stays[span["from"]:span["to"]] = False
            kept = words if stays.all() else [w for w, s in zip(words, stays.tolist()) if s]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"], dtype=object)

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return (texts.join(repeated_passages(docs, window), ["doc_id", "text_key"], "left")
            .select("doc_id", remove("text", "spans").alias("result")).select("doc_id", "result.*"))
