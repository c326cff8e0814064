"""Secrets in texts: known formats, and strings of high entropy."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per kind the pattern, the group whose length counts and the least length.
KNOWN_FORMATS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Strings whose entropy is measured, in windows of this many characters.
CANDIDATE, WINDOW = r"[A-Za-z0-9+/_=-]{24,}", 24
# Least entropy in bits by the characters a candidate is made of.
CLASSES = [(r"^[0-9]+$", 3.1), (r"^[0-9A-Fa-f]+$", 3.2), (r"^[A-Za-z]+$", 4.2), (r"", 4.0)]
# Not secrets: words joined by signs, counting and placeholders.
ALLOWED = r"^[A-Za-z]?[a-z]*([-_/=+]+[A-Za-z]?[a-z]*)*$|(?i)example|sample|placeholder|abcdefgh|01234567|12345678"
# Such a word alone between signs, with more behind it, names what follows and
# says nothing about it: SAMPLE_KEY=..., /examples/...
LABEL = r"(?i)(?<![A-Za-z0-9])(?:(?:example|sample|placeholder)s?|abcdefgh[a-z]*|0?1234567[890]*)(?=[-_/=+]+[A-Za-z0-9])"

KINDS = [*KNOWN_FORMATS, "entropy"]
# Matches whose positions are added up together.
BLOCK_MATCHES = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _located(text: Column, pattern: str, group: int) -> Column:
    """Matches from left to right: (start, end, match, group), in characters.

    Splitting by the pattern gives the stretches between the matches, so their
    lengths add up to the positions.  They are added up in blocks, since an
    array is copied whenever something is appended to it.
    """
    rows = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("group"))
    none = F.array().cast("array<struct<start:int,end:int,match:string,group:string>>")
    state = lambda at, found: F.struct(at.alias("at"), found.alias("found"))

    def add(done: Column, row: Column) -> Column:
        start = done["at"] + F.length(row["gap"])
        end = start + F.length(row["match"])
        return state(end, F.array_append(done["found"], F.struct(
            start.alias("start"), end.alias("end"), row["match"].alias("match"), row["group"].alias("group"))))

    def add_block(done: Column, block: Column) -> Column:
        return _with(F.aggregate(block, state(done["at"], none), add),
                     lambda more: state(more["at"], F.array_append(done["found"], more["found"])))

    def blocks(rows: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(rows), F.lit(1)), F.lit(BLOCK_MATCHES)),
                           lambda begin: F.slice(rows, begin, BLOCK_MATCHES))

    found = F.aggregate(_with(F.filter(rows, lambda r: r["match"].isNotNull()), blocks),
                        state(F.lit(0), F.array(none)), add_block, lambda done: F.flatten(done["found"]))
    # Most texts hold no match and are read once.
    return F.when(text.rlike(pattern), found).otherwise(none)


def _least_entropy(candidate: Column) -> Column:
    least = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        least = F.when(candidate.rlike(pattern), bits).otherwise(least)
    return least


def _random_part(candidate: Column) -> Column:
    """(start, end) of the windows of ``candidate`` whose entropy is high; end is 0 if none is.

    The state holds how often each character is in the window and the sum of
    n x log2(n) over these counts.  Each step takes in one character and lets
    one go, which changes two terms of the sum.
    """
    chars = F.split(candidate, "")
    letters = F.array_distinct(chars)
    term = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def step(state: Column, place: Column) -> Column:
        enters = F.array_position(letters, F.get(chars, place)).cast("int") - 1
        leaves = F.coalesce(F.array_position(letters, F.get(chars, place - WINDOW)).cast("int") - 1, F.lit(-1))
        more, less = F.get(state["counts"], enters), F.get(state["counts"], leaves)
        same = enters == leaves
        change = F.when(same, 0.0).otherwise(
            term(more + 1) - term(more) + F.when(leaves >= 0, term(less - 1) - term(less)).otherwise(0.0))
        total = state["total"] + change
        high = (place >= WINDOW - 1) & (F.lit(math.log2(WINDOW)) - total / WINDOW >= state["least"])
        return F.struct(
            F.transform(state["counts"], lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int")).alias("counts"),
            total.alias("total"), state["least"].alias("least"),
            F.when(high & (state["end"] == 0), place - WINDOW + 1).otherwise(state["start"]).alias("start"),
            F.when(high, place + 1).otherwise(state["end"]).alias("end"))

    start = F.struct(F.transform(letters, lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("total"),
                     _least_entropy(candidate).alias("least"), F.lit(0).alias("start"), F.lit(0).alias("end"))
    return F.aggregate(F.sequence(F.lit(0), F.length(candidate) - 1), start, step,
                       lambda state: F.struct(state["start"], state["end"]))


def secret_spans(text: Column) -> Column:
    """The secrets of ``text``: a sorted array of (start, kind_order, end, kind).

    Positions count characters and end is exclusive.  Beside the known formats
    it reports, as kind ``entropy``, every part of a long string in which each
    window of 24 characters is as random as a key of its character class,
    unless the allow-list explains it.  A placeholder word that only labels
    the string beside it does not count.  Kinds may overlap.  Null and empty
    texts have no secrets.
    """
    text = F.coalesce(text, F.lit(""))

    def span(kind: str, start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind_order"), end.alias("end"),
                        F.lit(kind).alias("kind"))

    def known(kind: str) -> Column:
        pattern, group, least = KNOWN_FORMATS[kind]
        long_enough = F.filter(_located(text, pattern, group), lambda m: F.length(m["group"]) >= least)
        return F.transform(long_enough, lambda m: span(kind, m["start"], m["end"]))

    candidates = F.filter(_located(text, CANDIDATE, 0), lambda m: ~F.regexp_replace(m["match"], LABEL, "").rlike(ALLOWED))
    random = F.filter(F.transform(candidates, lambda m: F.struct(m["start"].alias("at"), _random_part(m["match"]).alias("part"))),
                      lambda r: r["part"]["end"] > 0)
    high = F.transform(random, lambda r: span("entropy", r["at"] + r["part"]["start"], r["at"] + r["part"]["end"]))
    return F.sort_array(F.concat(*map(known, KNOWN_FORMATS), high))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
