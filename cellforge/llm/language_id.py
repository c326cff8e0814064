"""Languages of a document as a mixture, inferred by expectation-maximisation."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import broadcast_if_small, saved

# Byte trigrams are counted in this many cells.
CELLS = 1 << 15
# Labelled documents per language that the model is fitted on, at most.
SAMPLE_DOCS = 1000
STEPS = 20
# What a further language must add to the log-likelihood, per log of the
# number of trigrams.
PENALTY = 2.0

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[[c for c in range(128) if not chr(c).isalpha()]] = 32


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The cells of a text's letter trigrams and how often each occurs."""
    raw = _FOLD[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    grams = (raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA77) + raw[2:] * np.uint32(0xC2B2AE3D))
    grams = grams[(raw[1:-1] != 32)] >> np.uint32(17)
    return np.unique(grams, return_counts=True)


class LanguageModel(NamedTuple):
    """Per language the probability of every trigram cell."""

    languages: list[str]
    likelihood: np.ndarray  # cells x languages

    def _shares(self, seen: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Mixture shares by expectation-maximisation, and their log-likelihood."""
        shares = np.full(seen.shape[1], 1 / seen.shape[1])
        for _ in range(STEPS if seen.shape[1] > 1 else 0):
            shares = shares * ((counts / (seen @ shares)) @ seen) / counts.sum()
        return shares, float(counts @ np.log(seen @ shares))

    def mixture(self, text: str | None) -> tuple[str | None, float, dict[str, float]]:
        """(main language, its share among all, shares of the languages chosen).

        Languages join in the order of their share in the mixture of all, as
        long as each raises the penalised likelihood.
        """
        if not text or not any(map(str.isalpha, text)):
            return "und", 0.0, {}
        if not self.languages:
            return None, 0.0, {}
        cells, counts = trigrams(text)
        seen = self.likelihood[cells]
        every, _ = self._shares(seen, counts)
        order = np.argsort(-every, kind="stable")
        price = PENALTY * np.log(counts.sum() + 1)
        chosen, best = None, -np.inf
        for size in range(1, len(order) + 1):
            shares, fit = self._shares(seen[:, order[:size]], counts)
            if fit - price * size <= best:
                break
            chosen, best = shares, fit - price * size
        main = order[int(chosen.argmax())]
        return (self.languages[main], float(min(1.0, every[main])),
                {self.languages[k]: float(s) for k, s in zip(order, chosen)})


def fit_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """A model from rows of (doc_id, text, lang).

    It is fitted on at most ``sample_docs`` documents of each language, drawn
    by a hash of doc_id.  Rows without text or language are not used.
    """
    usable = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # Over twice the wanted share of the hashes holds enough documents, and
    # spares a common language's task all others.
    sizes = saved(usable.groupBy("lang").agg(F.count("*").alias("size")))
    likely = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 <= (2 * sample_docs + 50) / F.col("size")
    sample = saved(usable.select("doc_id", "lang").join(broadcast_if_small(sizes), "lang").where(likely)
                   .withColumn("turn", F.row_number().over(drawn))
                   .where(F.col("turn") <= sample_docs).select("doc_id", "lang").distinct())

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                cells, counts = trigrams(text)
                totals.setdefault(lang, np.zeros(CELLS, np.int64))[cells] += counts
        for lang, total in totals.items():
            cells = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "cell": cells, "n": total[cells]})

    counts = (usable.join(broadcast_if_small(sample), ["doc_id", "lang"]).mapInPandas(count, "lang string, cell int, n long")
              .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((CELLS, len(languages)), 0.5)
    table[counts["cell"], [languages.index(x) for x in counts["lang"]]] += counts["n"]
    return LanguageModel(languages, table / table.sum(axis=0))


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score and lang_shares, from the whole text alone.

    ``und`` stands for a null text or one without letters, with score 0.  A
    model fitted on no document predicts null.  Columns of these names are
    replaced.
    """
    @F.pandas_udf("lang_pred string, score double, lang_shares map<string, double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.mixture(t) for t in texts], columns=["lang_pred", "score", "lang_shares"])

    found = docs.drop("lang_pred", "score", "lang_shares").withColumn("_language", predict(text))
    return found.select(*[c for c in found.columns if c != "_language"], "_language.*")
