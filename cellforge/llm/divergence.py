"""How the wording of each source differs from its language and from other sources."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import saved
from .transducer import Transducer

# Terms in one transducer, about.
PART_TERMS = 200_000
# Distinct terms that a task counts before it passes them on.
COUNTED_TERMS = 300_000
# Term text that one task reads through a transducer.
CHUNK_BYTES = 4_000_000
# Cells of the table of terms by sources that one task compares.
BLOCK_CELLS = 4_000_000
# Probabilities are whole numbers of this unit.
UNIT = 1_000_000_000

# Letters and all characters beyond ASCII make up terms, in UTF-8 as well as in text.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """The terms of ``text`` in UTF-8, with A-Z as a-z."""
    return text.encode().translate(_TERM_BYTES).split(b" ")


def document_frequency(docs: DataFrame, least_docs: int) -> DataFrame:
    """(lang, term) of the terms that at least ``least_docs`` documents of the language hold."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Counter] = {}

        def rows() -> pd.DataFrame:
            table = [(lang, term.decode(), n) for lang, counted in found.items() for term, n in counted.items() if term]
            found.clear()
            return pd.DataFrame(table, columns=["lang", "term", "docs"])

        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                found.setdefault(lang, Counter()).update(set(terms_of(text)))
                if sum(map(len, found.values())) > COUNTED_TERMS:
                    yield rows()
        yield rows()

    return (docs.select("lang", "text").mapInPandas(count, "lang string, term string, docs long")
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
            .select("lang", "term"))


def transducers(kept: DataFrame) -> DataFrame:
    """(part, lang, first, terms, automaton, earlier): the sorted vocabulary in parts.

    ``earlier`` is the number of the language's terms in the parts before, so
    a term's ordinal is ``earlier`` and its place in ``terms``.
    """
    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"lang": [], "term": []}, dtype=object), *frames])
        for lang, terms in rows.groupby("lang", sort=True)["term"]:
            automaton = Transducer.build(term.encode() for term in terms)
            yield pd.DataFrame({"lang": [lang], "first": [terms.iloc[0]], "terms": [terms.to_list()], "automaton": [automaton.dump()]})

    parts = saved(kept.repartitionByRange(1 + kept.count() // PART_TERMS, "lang", "term").sortWithinPartitions("lang", "term")
                  .mapInPandas(build, "lang string, first string, terms array<string>, automaton binary"))
    before = Window.partitionBy("lang").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    # A row per part, without its terms.
    starts = parts.select("lang", "first", F.size("terms").alias("size")).withColumns({
        "earlier": F.coalesce(F.sum("size").over(before), F.lit(0)),
        "part": F.row_number().over(Window.orderBy("lang", "first")) - 1}).drop("size")
    return saved(parts.join(starts, ["lang", "first"]))


def _term_chunks(docs: DataFrame, starts: list[tuple[str, bytes]]) -> DataFrame:
    """(part, lang, source, terms, times): each source's text as counted terms, dealt to the vocabulary's parts."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[str, str], Counter] = {}

        def rows() -> pd.DataFrame:
            dealt: dict[tuple, tuple[list, list]] = {}
            for (lang, source), counted in found.items():
                for term, n in counted.items():
                    part = bisect_right(starts, (lang, term)) - 1
                    if term and part >= 0 and starts[part][0] == lang:
                        terms, times = dealt.setdefault((part, lang, source), ([], []))
                        terms.append(term)
                        times.append(n)
            found.clear()
            return pd.DataFrame([(*key, b" ".join(terms), times) for key, (terms, times) in dealt.items()],
                                columns=["part", "lang", "source", "terms", "times"])

        for frame in frames:
            for lang, source, text in zip(frame["lang"], frame["source"], frame["text"]):
                found.setdefault((lang, source), Counter()).update(terms_of(text))
                if sum(map(len, found.values())) > COUNTED_TERMS:
                    yield rows()
        yield rows()

    return docs.select("lang", "source", "text").mapInPandas(
        count, "part int, lang string, source string, terms binary, times array<long>")


def term_counts(docs: DataFrame, parts: DataFrame) -> DataFrame:
    """(lang, source, ordinal, n): how often each source uses each term of the vocabulary.

    The text reaches a part's transducer as counted terms.  Where many of them
    belong to one part, several tasks have a copy of its transducer.
    """
    starts = [(row["lang"], row["first"].encode()) for row in parts.select("lang", "first", "part").orderBy("part").collect()]
    chunks = saved(_term_chunks(docs, starts)).withColumn("size", F.octet_length("terms"))
    shares = chunks.groupBy("part").agg((1 + F.floor(F.sum("size") / CHUNK_BYTES)).cast("int").alias("shares"))
    dealt = chunks.join(F.broadcast(shares), "part").withColumn(
        "share", F.pmod(F.xxhash64("source", "terms"), F.col("shares")).cast("int")).drop("size", "shares")
    copies = (parts.select("part", "automaton", "earlier").join(shares, "part")
              .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares"))

    def recount(automata: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if automata.empty or rows.empty:
            return pd.DataFrame({"lang": [], "source": [], "ordinal": [], "n": []}, dtype=object)
        # Sources share most terms, so each distinct one is read once, in order.
        number, terms = pd.factorize(np.array(b" ".join(rows["terms"]).split(b" "), object), sort=True)
        place = Transducer.load(automata["automaton"].iloc[0]).ordinals(terms.tolist())[number]
        chunk = np.repeat(np.arange(len(rows)), rows["times"].map(len))[place >= 0]
        found = pd.DataFrame({"source": pd.factorize(rows["source"])[0][chunk], "ordinal": place[place >= 0],
                              "n": np.concatenate(rows["times"].to_list())[place >= 0]})
        found = found.groupby(["source", "ordinal"], as_index=False)["n"].sum()
        return found.assign(lang=rows["lang"].iloc[0], source=pd.factorize(rows["source"])[1].to_numpy()[found["source"]],
                            ordinal=found["ordinal"] + automata["earlier"].iloc[0])

    return (copies.groupBy("part", "share").cogroup(dealt.groupBy("part", "share"))
            .applyInPandas(recount, "lang string, source string, ordinal long, n long")
            .groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")))


def _probability(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (n + 2) / (total + 2 * terms)), exactly; 1 without any term."""
    above = (n + 2).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.when(terms > 0, 1 + F.call_function("div", above, (total + 2 * terms).cast("decimal(20,0)"))).otherwise(1)


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compared(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, over all terms.

    Terms go to tasks in blocks; a task holds a table of its terms by the
    language's sources and adds up each pair's distance.
    """
    def compare(table: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("source").reset_index(drop=True)
        width = int(sources["width"].iloc[0])
        p = np.repeat(sources["absent"].to_numpy()[:, None], width, axis=1)
        if len(table):
            row = pd.Index(sources["source"]).get_indexer(table["source"])
            p[row, table["ordinal"].to_numpy() - int(sources["begin"].iloc[0])] = table["p"]
        names, found = sources["source"].to_numpy(), []
        for k in range(len(p)):
            value = ((p - p[k]) ** 2 // (p + p[k])).sum(axis=1)
            found.append(pd.DataFrame({"lang": sources["lang"].iloc[0], "source": names[k], "item": names, "value": value}).drop(index=k))
        return pd.concat(found)

    per_block = F.greatest(F.lit(1), F.floor(F.lit(BLOCK_CELLS) / F.col("sources"))).cast("long")
    langs = groups.groupBy("lang").agg(F.count("*").alias("sources")).withColumn("per_block", per_block).drop("sources")
    begin = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("terms") - 1, F.lit(0)), "per_block"))
    sources = groups.join(langs, "lang").withColumn("begin", begin).withColumn(
        "width", F.least("per_block", F.col("terms") - F.col("begin")))
    table = counts.join(langs, "lang").withColumn("begin", F.col("ordinal") - F.col("ordinal") % F.col("per_block"))
    return (table.select("lang", "begin", "source", "ordinal", "p").groupBy("lang", "begin")
            .cogroup(sources.select("lang", "begin", "source", "absent", "width").groupBy("lang", "begin"))
            .applyInPandas(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets a source apart, and from which others.

    ``docs`` has text, lang and source; null counts as the empty string.
    Terms are runs of letters and of characters beyond ASCII; only A-Z lose
    their case.  A language keeps the terms that at least ``least_docs`` of
    its documents hold.  A term's probability p in a source is smoothed by two
    and counted in billionths; the distance of two probabilities is
    (p - q)^2 / (p + q), rounded down.

    Part ``pair`` ranks the other sources of the language by their distance,
    summed over all terms.  Part ``term`` lists the ``top_terms`` terms that
    the source uses more than its language does.  Ranks go by value, then by
    item in UTF-8 order, which for terms is the order of their ordinals.

    A source without any kept term is compared like the others; without kept
    terms in the language all distances are 0.  Repeated rows count again.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    docs = docs.select(text("text"), text("lang"), text("source"))
    parts = transducers(saved(document_frequency(docs, least_docs)))
    vocabulary = parts.groupBy("lang").agg(F.sum(F.size("terms")).alias("terms"))
    counts = saved(term_counts(docs, parts))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(vocabulary, "lang", "left").join(totals, ["lang", "source"], "left")
              .na.fill(0, ["terms", "total"]))
    groups = saved(groups.withColumn("absent", _probability(F.lit(0), F.col("total"), F.col("terms"))))
    used = counts.join(groups, ["lang", "source"]).withColumn("p", _probability(F.col("n"), F.col("total"), F.col("terms")))

    pairs = _compared(used.select("lang", "source", "ordinal", "p"), groups)
    by_item = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_item).alias("rank"))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    in_lang = (counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("lang_n")).join(whole, "lang").join(vocabulary, "lang")
               .select("lang", "ordinal", _probability(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")))
    by_ordinal = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    top = (used.join(in_lang, ["lang", "ordinal"]).where("p > q").withColumn("value", _distance(F.col("p"), F.col("q")))
           .withColumn("rank", F.row_number().over(by_ordinal)).where(F.col("rank") <= top_terms))
    names = parts.select("lang", "earlier", F.posexplode("terms").alias("place", "item")).select(
        "lang", (F.col("earlier") + F.col("place")).alias("ordinal"), "item")
    top = top.join(names, ["lang", "ordinal"]).select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    return pairs.unionByName(top)
