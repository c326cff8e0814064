"""Quality rules: measures of a single text, and lines that many documents of a host share."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import saved
from .hashing import xxh64_slices
from .words import Words, find_words, in_steps

SPACE = " \t\n\v\f\r"
SYMBOLS = re.compile(r"[#*$%&|<>]")
_NUMBER = re.compile(r"[0-9]+")
# Words in the windows that count as repeated.
REPEAT_WORDS = 3

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def line_key(line: str) -> int:
    """A hash of ``line`` that case, spacing and the values of numbers do not change."""
    plain = _NUMBER.sub("0", " ".join(line.lower().split()))
    return xxhash.xxh64_intdigest(plain.encode()) - 2 ** 63


def repeated_words(words: Words) -> np.ndarray:
    """Per text, its words in windows of three words that the text has twice or more."""
    text = np.repeat(np.arange(len(words.count)), words.count)
    covered = np.zeros(len(text), bool)
    if len(text) >= REPEAT_WORDS:
        hashes = xxh64_slices(words.data, words.starts, words.ends, 0)
        size = len(hashes) - REPEAT_WORDS + 1
        window = text[:size].astype(np.uint64)
        for k in range(REPEAT_WORDS):
            window = (window ^ hashes[k:k + size]) * np.uint64(0x9E3779B97F4A7C15)
            window ^= window >> np.uint64(29)
        place = np.flatnonzero(text[:size] == text[REPEAT_WORDS - 1:])
        _, number, times = np.unique(window[place], return_inverse=True, return_counts=True)
        for k in range(REPEAT_WORDS):
            covered[place[times[number] > 1] + k] = True
    return np.bincount(text[covered], minlength=len(words.count))


def _line_measures(text: str) -> tuple[int, int, int, list[int], list[int], list[int]]:
    """Symbols, characters in words, repeated lines; number, key and words of each line with a word."""
    lines = [(k, line, len(line.encode().split())) for k, line in enumerate(text.split("\n")) if line.strip(SPACE)]
    return (len(SYMBOLS.findall(text)), len(text) - sum(map(text.count, SPACE)),
            len(lines) - len({line for _, line, _ in lines}),
            [k for k, _, _ in lines], [line_key(line) for _, line, _ in lines], [n for _, _, n in lines])


def measured(texts: DataFrame) -> DataFrame:
    """``texts`` (id_key, text_key, host, text) with measures and lines instead of the text."""
    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for begin, step in in_steps([t.encode() if t else b"" for t in frame["text"]]):
                part = frame.iloc[begin:begin + len(step)]
                words = find_words(step)
                symbols, chars, repeats, number, key, size = zip(*map(_line_measures, part["text"].fillna("")))
                yield pd.DataFrame({
                    "id_key": part["id_key"].to_numpy(), "text_key": part["text_key"].to_numpy(),
                    "host": part["host"].to_numpy(), "n_words": words.count, "word_chars": chars, "n_symbols": symbols,
                    "n_dup_lines": repeats, "n_repeat_words": repeated_words(words),
                    "line_number": number, "line_key": key, "line_words": size})

    return texts.mapInPandas(measure, f"id_key long, text_key long, host string, {MEASURES}, "
                                      "line_number array<int>, line_key array<long>, line_words array<int>")


def common_lines(texts: DataFrame, most_texts: int, most_share: float) -> DataFrame:
    """(host, line) of lines in more different texts of their host than both limits allow."""
    once = texts.select("host", "text_key", F.explode("line_key").alias("line")).distinct()
    sizes = (texts.select(F.col("host").alias("of_host"), "text_key").distinct()
             .groupBy("of_host").agg(F.count("*").alias("host_texts")))
    return (once.groupBy("host", "line").agg(F.count("*").alias("texts")).where(F.col("texts") > most_texts)
            .join(sizes, F.col("host").eqNullSafe(F.col("of_host")))
            .where(F.col("texts") > F.col("host_texts") * most_share).select("host", "line"))


def _without_lines(text: Column, numbers: Column) -> Column:
    stays = F.filter(F.split(text, "\n", -1), lambda line, k: ~F.array_contains(numbers, k))
    return F.when(F.size(numbers) > 0, F.array_join(stays, "\n")).otherwise(text)


def judge_quality(docs: DataFrame, host: str = "source", most_texts: int = 10, most_share: float = 0.01,
                  least_words: int = 50, most_repeats: float = 0.5, least_left: float = 0.5) -> DataFrame:
    """One row per document: its measures, base_failed, n_common_words, kept and text, the lines that stay.

    A text fails at once (base_failed) with fewer than ``least_words`` words,
    or if more than the share ``most_repeats`` of them lies in repeated
    three-word windows.  Then lines are compared across documents: a line in
    more than ``most_texts`` different texts of its ``host``, and in more than
    ``most_share`` of them, is boilerplate and goes.  Case, spacing and the
    values of numbers make no difference, and exact copies of a text count
    once, so a copied document does not turn into boilerplate.  A document that
    keeps less than ``least_left`` of its words is depleted and rejected.

    A null text counts as empty and fails.  Rows without a host form a host of
    their own.  Repeated rows are judged alike.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col(host).cast("string").alias("host"))
    texts = texts.withColumns({"id_key": F.xxhash64("doc_id", "host"), "text_key": F.xxhash64("text")})
    found = saved(measured(texts.select("id_key", "text_key", "host", "text")).dropDuplicates(["id_key", "text_key"]))
    common = common_lines(found, most_texts, most_share).select(F.col("host").alias("of_host"), "line")
    lines = found.select("id_key", "text_key", "host", F.explode(F.arrays_zip("line_number", "line_key", "line_words")).alias("at"))
    gone = (lines.join(common, (F.col("at.line_key") == F.col("line")) & F.col("host").eqNullSafe(F.col("of_host")))
            .groupBy("id_key", "text_key")
            .agg(F.sum("at.line_words").alias("n_common_words"), F.collect_list("at.line_number").alias("common")))
    judged = found.drop("host", "line_number", "line_key", "line_words").join(gone, ["id_key", "text_key"], "left")
    n_words, common_words = F.col("n_words"), F.coalesce("n_common_words", F.lit(0))
    failed = (n_words < least_words) | (F.col("n_repeat_words") > n_words * most_repeats)
    return texts.join(judged, ["id_key", "text_key"]).select(
        "doc_id", *[name.split()[0] for name in MEASURES.split(", ")], failed.alias("base_failed"),
        common_words.alias("n_common_words"), (~failed & (n_words - common_words >= n_words * least_left)).alias("kept"),
        _without_lines(F.col("text"), F.coalesce("common", F.array().cast("array<int>"))).alias("text"))
