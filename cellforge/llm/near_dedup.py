"""Near-duplicate documents by SimHash and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import saved
from .components import component_roots
from .fingerprints import with_fingerprint

BITS = 64


def _segments(segments: int, distance: int) -> list[tuple[int, int, int]]:
    """(first bit, width, search radius) of each segment of a fingerprint.

    If two fingerprints differ in at most ``distance`` bits, then one segment
    of theirs lies within its radius: were all beyond, the differences would
    add up to more.
    """
    radius, more = divmod(distance, segments)
    widths = [BITS // segments + (k < BITS % segments) for k in range(segments)]
    return [(sum(widths[:k]), width, radius if k <= more else radius - 1)
            for k, width in enumerate(widths)]


def _segment(first: int, width: int) -> Column:
    return F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))


def _ball(value: Column, width: int, radius: int) -> Column:
    """All values of ``width`` bits that differ from ``value`` in up to ``radius`` bits."""
    flips = masks = [0]
    for _ in range(radius):
        flips = sorted({m | 1 << bit for m in flips for bit in range(width) if not m >> bit & 1})
        masks = masks + flips
    return F.transform(F.lit(masks), lambda mask: value.bitwiseXOR(mask.cast("long")))


def fingerprint_links(fingerprints: DataFrame, distance: int, segments: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in up to ``distance`` bits.

    Each fingerprint is filed once under every segment's value and looks up
    the small Hamming ball around its own value there; what it finds is
    checked on all 64 bits.  Three segments give about two million values
    each; from some tens of millions of distinct fingerprints on, two segments
    (four billion values, larger balls) do less work for the same result.
    """
    plan = [s for s in enumerate(_segments(segments, distance)) if s[1][2] >= 0]
    table = fingerprints.select(
        F.col("fingerprint").alias("b"),
        F.inline(F.array(*[F.struct(F.lit(k).alias("segment"), _segment(first, width).alias("value"))
                           for k, (first, width, _) in plan])))
    probes = fingerprints.select(
        F.col("fingerprint").alias("a"),
        F.inline(F.array(*[F.struct(F.lit(k).alias("segment"), _ball(_segment(first, width), width, radius).alias("values"))
                           for k, (first, width, radius) in plan]))
    ).select("a", "segment", F.explode("values").alias("value"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    same = (F.col("probes.segment") == F.col("table.segment")) & (F.col("probes.value") == F.col("table.value"))
    return (probes.alias("probes").join(table.alias("table"), same & (F.col("a") < F.col("b")) & near)
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle: int, distance: int, segments: int = 3,
                    carry: Iterable[str] = ()) -> DataFrame:
    """One row per document: doc_id, fingerprint (long), component_id, kept and the columns in ``carry``.

    Documents are linked if their fingerprints (see ``with_fingerprint``)
    differ in up to ``distance`` bits; component_id is the smallest doc_id
    that can be reached over links, the document's own included.  One row of
    each component is kept, one with that doc_id.

    Equal fingerprints are searched once, however many documents share them,
    so a large group of copies costs no more than one document.  A null or
    empty text has fingerprint zero and is linked like any other.  A repeated
    row is returned as often as it occurs.  A component in which all doc_ids
    are null has a null component_id.  Other columns are ignored.
    """
    marked = saved(with_fingerprint(docs.select("doc_id", "text", *carry), shingle)
                   .select("doc_id", "fingerprint", *carry, F.monotonically_increasing_id().alias("row")))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    distinct = saved(marked.groupBy("fingerprint").agg(F.min(first).alias("first")))
    roots = component_roots(fingerprint_links(distinct.select("fingerprint"), distance, segments))
    rooted = saved(distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
                   .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    stays = rooted.groupBy("root").agg(F.min("first").alias("stays"))
    named = rooted.join(stays, "root").select(
        "fingerprint", F.col("stays.doc_id").alias("component_id"), F.col("stays.row").alias("kept_row"))
    return marked.join(named, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", (F.col("row") == F.col("kept_row")).alias("kept"), *carry)
