"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD, broadcast_if_small, saved

# Parts into which a source's random order is cut, so that no task has to sort
# a whole source.
PARTS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _levelled(rows: DataFrame, total: Column | str, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``rows`` with the level at which they take ``total`` together in each group.

    A row takes weight x level, at most its ceiling.  ``order`` puts those
    first that are full at the lowest level (``fill``).  The level is null if
    all are full.
    """
    fills = Window.partitionBy(*group).orderBy(*order)
    all_rows = fills.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.try_divide(F.max(total).over(all_rows) - F.sum("ceiling").over(fills) + F.col("ceiling"),
                         F.sum("weight").over(all_rows) - F.sum("weight").over(fills) + F.col("weight"))
    return (rows.withColumn("level", level)
            .withColumn("level", F.first(F.when(F.col("fill") > F.col("level"), F.col("level")), True).over(all_rows)))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(source, source_size, target) for rows of (source, size).

    Sources in text order, null last, take the ``weights`` in turn and share
    the total size by them.  No target exceeds ``most`` times its source's
    size; what is cut off goes to the other sources by weight.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turns = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", number)
               .withColumn("weight", F.get(turns, (F.col("number") - 1) % len(weights)))
               .withColumn("ceiling", F.col("source_size") * float(most))
               .withColumn("fill", F.col("ceiling") / F.col("weight"))
               .withColumn("total", F.sum("source_size").over(Window.partitionBy())))
    return (_levelled(sources, "total", [], [F.col("fill"), F.col("number")])
            .select("source", "source_size",
                    F.coalesce(F.least("ceiling", F.col("weight") * F.col("level")), "ceiling").alias("target")))


def _grade(importance: Column) -> Column:
    """``importance`` as a number of quarter powers of two, from 2^-8 to 2^8."""
    known = F.when(importance > 0, F.least(importance, F.lit(256.0)))
    grade = F.round(4 * F.log2(F.greatest(F.coalesce(known, F.lit(0.0)), F.lit(1 / 256)))).cast("int")
    # Never null, so that a join needs no filter that would count a text's words once more.
    return F.coalesce(grade, F.lit(-32))


def _odds(share: Column) -> Column:
    return share / (1 - share)


def _draw(seed: int) -> Column:
    """A reproducible random number of a document, inside (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)


def expected_copies(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Per source and grade of importance, how many copies of a document the mix should hold.

    ``sizes`` has source, size and grade.  Copies are in proportion to
    importance, at most ``most``, and meet the source's target in words.  They
    come as ``whole``, which every document gets, and ``share``, its chance of one more.
    """
    grades = saved(sizes.groupBy("source", "grade").agg(F.sum("size").alias("size")))
    targets = source_targets(grades, weights, most).withColumnRenamed("source", "of_source")
    importance = F.pow(F.lit(2.0), F.col("grade") / 4)
    rows = (grades.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
            .withColumn("weight", importance * F.col("size"))
            .withColumn("ceiling", F.col("size") * float(most))
            .withColumn("fill", float(most) / importance))
    copies = (F.when(F.col("source_size") == 0, 0.0)
              .when(F.col("target") >= F.col("source_size") * float(most), float(most))
              .otherwise(F.coalesce(F.least(F.lit(float(most)), importance * F.col("level")), F.lit(float(most)))))
    source = Window.partitionBy("source")
    return (_levelled(rows, "target", ["source"], [F.desc("grade")])
            .withColumn("copies", copies).withColumn("whole", F.floor("copies"))
            .withColumn("share", F.col("copies") - F.col("whole"))
            .withColumn("wanted", F.col("target") - F.sum(F.col("whole") * F.col("size")).over(source))
            .withColumn("open", F.sum(F.when(F.col("share") > 0, F.col("size"))).over(source))
            .select("source", "grade", "source_size", "target", "whole", "share", "wanted", "open"))


def _ranked(docs: DataFrame, chances: DataFrame, seed: int) -> DataFrame:
    """``docs`` with the figures of their source and grade and, if they have a chance of one more copy, a rank."""
    of = chances.withColumnsRenamed({"source": "of_source", "grade": "of_grade"})
    return (docs.join(of, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("grade") == F.col("of_grade")))
            .drop("of_source", "of_grade")
            .withColumn("rank", F.when(F.col("share") > 0, _odds(_draw(seed)) / _odds(F.col("share")))))


def source_cuts(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0,
                seed: int = 1) -> DataFrame:
    """``expected_copies`` with the last Pareto rank of each source's sample.

    ``sizes`` has doc_id, source, size and grade.  After the whole copies, the
    rest of a source's target is a sample in the order of random odds divided
    by inclusion odds, cut where its words come closest to the target.
    Documents without a chance of one more copy, such as all of a source that
    is taken ``most`` times, are not ranked.
    """
    chances = broadcast_if_small(saved(expected_copies(sizes, weights, most)))
    # Scaled by the odds of the source's average share, ranks spread over all parts.
    usual = F.least(F.greatest(F.coalesce(F.try_divide("wanted", "open"), F.lit(0.5)), F.lit(1e-9)), F.lit(1 - 1e-9))
    scaled = F.col("rank") * _odds(usual)
    rows = (_ranked(sizes, chances, seed).where("rank is not null")
            .withColumn("part", F.floor((1 - 1 / (1 + scaled)) * PARTS)))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = (parts.withColumn("earlier", F.sum("words").over(Window.partitionBy("source").orderBy("part"))
                                - F.col("words"))
               .select(F.col("source").alias("of_source"), F.col("part").alias("of_part"), "earlier"))
    inside = F.sum("size").over(Window.partitionBy("source", "part").orderBy("rank", "doc_id")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    drawn = (rows.join(earlier, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part")))
             .withColumn("middle", F.col("earlier") + inside - F.col("size") / 2)
             .where(F.col("middle") <= F.col("wanted"))
             .groupBy("source").agg(F.max("rank").alias("last_rank")))
    return chances.join(drawn.withColumnRenamed("source", "of_source"),
                        F.col("source").eqNullSafe(F.col("of_source")), "left").drop("of_source", "wanted", "open")


def length_importance(size: Column) -> Column:
    """Importance that grows with the logarithm of a document's words, so that fragments are drawn less often."""
    return F.log2(size + 2)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 1,
                size: Column | None = None, importance: Column | None = None) -> DataFrame:
    """``docs`` with size, source_size, target and copies (how often the mix takes it).

    ``size`` defaults to the number of words, ``importance`` to
    ``length_importance`` of them.  Within a source, a document's expected
    copies are in proportion to its importance, which counts in steps of a
    quarter power of two from 2^-8 to 2^8 (null, zero and less: the lowest).
    Reruns give the same copies, because chance comes from doc_id and
    ``seed``.  A null or empty text has size zero and is drawn like any other;
    null is a source of its own.  Repeated rows share one draw.  Columns of
    ``docs`` with the names added here are replaced.
    """
    added = ["size", "grade", "source_size", "target", "whole", "share", "last_rank", "rank", "copies"]
    sized = docs.withColumn("size", word_count(F.col("text")) if size is None else size)
    sized = sized.withColumn("grade", _grade(length_importance(F.col("size")) if importance is None else importance))
    sized = sized.drop(*[c for c in added[2:] if c in docs.columns])
    cuts = broadcast_if_small(saved(source_cuts(
        saved(sized.select("doc_id", "source", "size", "grade")), weights, most, seed)))
    copies = F.col("whole") + F.coalesce((F.col("rank") <= F.col("last_rank")).cast("long"), F.lit(0))
    return _ranked(sized, cuts, seed).withColumn("copies", copies).drop("grade", "whole", "share", "last_rank", "rank")
