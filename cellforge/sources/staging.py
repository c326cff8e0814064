"""Staged dumps: delimited text files under ``<root>/<table>/<yyyyMMdd>/``.

``stage_snapshot`` lands lines under a dated directory so that a rerun
replaces that date as a whole and no other.  ``scan_staged`` reads every file
of one dated directory, whoever wrote it, and gives each line its file and its
1-based line number.

Line numbers are exact without reading any file in one piece: every line
belongs to exactly one input split, and within a split Spark reads lines in
order.  The scan numbers rows with ``monotonically_increasing_id``, counts
the lines of each (file, split), turns those counts into per-file offsets
and adds them back, one small row per split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import strip_one_cr
from . import fs

# Above this many input splits the offsets are joined with a shuffle instead
# of being broadcast (each split is one small row).
MAX_BROADCAST_SPLITS = 200_000


def stage_snapshot(lines: DataFrame, dated_dir: str, line_col: str = "line") -> str:
    """Replace the dated staging directory with these lines.

    The lines are written next to the target first and swapped in only when
    the write succeeded, so a failed run leaves the previous staging intact.
    An empty set of lines leaves the date empty.
    """
    spark = lines.sparkSession
    tmp = fs.sibling(dated_dir, "incoming")
    lines.select(F.col(line_col).alias("value")).write.option("lineSep", "\n").text(tmp)
    swap = fs.DirectorySwap(spark)
    try:
        swap.replace(tmp, dated_dir)
    except Exception:
        swap.rollback()
        fs.delete_own(spark, tmp)
        raise
    swap.commit()
    return dated_dir


def _qualified(spark: SparkSession, path: str) -> str:
    jfs, p = fs._jvm_path(spark, path)
    return str(jfs.makeQualified(p).toString()).rstrip("/")


def _split_estimate(spark: SparkSession, paths: list[str]) -> int:
    split = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes", "128m"))
    files = size = 0
    for path in paths:
        jfs, p = fs._jvm_path(spark, path)
        summary = jfs.getContentSummary(p)
        files += int(summary.getFileCount())
        size += int(summary.getLength())
    return files + size // max(int(split), 1)


def read_numbered_lines(spark: SparkSession, path: str | list[str], root: str | None = None,
                        encoding: str | None = None) -> DataFrame:
    """Every line under ``path`` (a folder, or a list of files) as (file_path, line_no, line).

    Lines end at a line feed only; a carriage return stays part of the line.
    With ``encoding`` the raw bytes are decoded in that code page and a byte
    sequence it does not define stops the job.  With ``root`` the reported
    file path is the part below that root, starting with ``/``.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
           .text(paths).select(*scan_columns()))
    small = _split_estimate(spark, paths) <= MAX_BROADCAST_SPLITS
    return number_lines(raw, root=root, encoding=encoding, broadcast_offsets=small)


def scan_columns() -> list:
    """What a text scan must carry for its lines to be numbered."""
    return [F.col("value"), F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block")]


# The place of a line: later lines of a file have greater ones, and later files too.
LINE_ORDER = ["file_path", "block", "row"]


def read_ordered_lines(spark: SparkSession, path: str, root: str | None = None, encoding: str | None = None) -> DataFrame:
    """Every line under ``path`` as (file_path, block, row, line), with its place but without its number.

    A place is known as soon as a line is read; numbering takes a second read
    of all files, to count the lines of earlier splits.
    """
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
           .text(path).select(*scan_columns()))
    return raw.select(_path_below(spark, root).alias("file_path"), F.col("_block").alias("block"),
                      F.monotonically_increasing_id().alias("row"), _decoded(encoding).alias("line"))


def _decoded(encoding: str | None) -> Column:
    return F.decode(F.col("value").cast("binary"), encoding) if encoding else F.col("value")


def _path_below(spark: SparkSession, root: str | None) -> Column:
    path = F.col("_file")
    if root is None:
        return path
    prefix = _qualified(spark, root)
    return F.when(path.startswith(prefix), path.substr(len(prefix) + 1, 1 << 30)).otherwise(path)


def number_lines(raw: DataFrame, root: str | None = None, encoding: str | None = None,
                 broadcast_offsets: bool = True) -> DataFrame:
    """(file_path, line_no, line) of a text scan carrying ``scan_columns()``.

    The scan must come straight from the files (no shuffle in between), so
    that each task reads whole input splits in order.
    """
    spark = raw.sparkSession
    raw = raw.withColumn("_id", F.monotonically_increasing_id())
    splits = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("_id").alias("_first"))
    before = Window.partitionBy("_file").orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if broadcast_offsets:
        offsets = F.broadcast(offsets)
    numbered = raw.join(offsets, ["_file", "_block"])
    return numbered.select(
        _path_below(spark, root).alias("file_path"),
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        _decoded(encoding).alias("line"))


def scan_staged(spark: SparkSession, dated_dir: str, header: str | None = None,
                header_ignore_case: bool = False, root: str | None = None,
                encoding: str | None = None, strip_cr: bool = True,
                drop_blank: bool = True, numbered: bool = True) -> DataFrame:
    """Read one table's staged files for one data date, in file order.

    A missing or empty dated directory is an error.  One trailing carriage
    return is removed from each line; blank lines and lines equal to
    ``header`` are dropped.  Other dates and tables are never read.  Lines
    come with their line_no, or without ``numbered`` with ``LINE_ORDER``, which
    saves a second read of the files.
    """
    if not fs.has_files(spark, dated_dir):
        raise FileNotFoundError(f"nothing staged under {dated_dir}")
    read = read_numbered_lines if numbered else read_ordered_lines
    lines = read(spark, dated_dir, root=root, encoding=encoding)
    if strip_cr:
        lines = lines.withColumn("line", strip_one_cr(F.col("line")))
    if drop_blank:
        lines = lines.where(F.col("line") != "")
    if header is not None:
        if header_ignore_case:
            lines = lines.where(F.lower(F.col("line")) != F.lit(header.lower()))
        else:
            lines = lines.where(F.col("line") != F.lit(header))
    return lines


def read_staged_dates(spark: SparkSession, dated_dirs: dict[str, str]) -> DataFrame:
    """Lines of several dated directories with their ``data_date``."""
    frames = [spark.read.option("lineSep", "\n").text(path)
              .select(F.lit(date).alias("data_date"), F.col("value").alias("line"))
              for date, path in dated_dirs.items() if fs.exists(spark, path)]
    if not frames:
        return spark.createDataFrame([], "data_date string, line string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
