"""Jobs about target regions: key placement, skew, split keys, splits and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import regions as rg
from ..operators.records import window_filter
from .common import DATA_DATE, RISK_TABLE, Tables


def _keys(t: Tables) -> DataFrame:
    return t.risk_results.select(F.col("req_id").alias("row_key")).distinct()


def assign_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request key with its risk-table region, one partition per region."""
    t = Tables(spark, data_dir)
    regions = t.regions(RISK_TABLE)
    return rg.assign_regions(_keys(t), regions, one_partition_per_region=True)


def load_region_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the 20191101 load's rows spread over the risk table's regions."""
    t = Tables(spark, data_dir)
    regions = t.regions(RISK_TABLE)
    spec = t.specs()[RISK_TABLE]
    window = window_filter(t.risk_results, "trn_time", DATA_DATE, spec.months, spec.days)
    keys = window.select(F.col("req_id").alias("row_key")).distinct()
    placed = rg.assign_regions(keys, regions).groupBy("region_id").agg(
        F.count(F.lit(1)).alias("row_keys"))
    cells_per_row = len(spec.columns) - 1
    listed = spark.createDataFrame([(r.region_id,) for r in regions], "region_id int")
    # One row per region: the total over them runs on that small list.
    total = F.sum("row_keys").over(Window.partitionBy())
    out = listed.join(placed, "region_id", "left").select(
        "region_id", F.coalesce("row_keys", F.lit(0)).cast("long").alias("row_keys"))
    return out.select(
        "region_id", "row_keys", (F.col("row_keys") * cells_per_row).cast("long").alias("cells"),
        F.coalesce(F.col("row_keys") / F.nullif(total, F.lit(0)), F.lit(0.0)).alias("share"))


def sort_by_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request key with its position in code-point order.

    The output is range-partitioned: each partition holds one contiguous key
    range, partitions in key order.
    """
    return rg.rank_keys(_keys(Tables(spark, data_dir)))


def compute_split_keys(spark: SparkSession, data_dir: str, regions: int = 8) -> DataFrame:
    """Exact split keys cutting the distinct request keys into 8 equal regions."""
    t = Tables(spark, data_dir)
    ranked = rg.rank_keys(_keys(t))
    n = ranked.count()
    ranks = rg.equal_split_ranks(n, regions)
    found = rg.keys_at_ranks(ranked, ranks)
    rows, last = [], None
    for i, r in enumerate(ranks, start=1):
        key = found.get(r)
        if key is not None and key != last:
            rows.append((i, key))
            last = key
    return spark.createDataFrame(rows, "split_index int, split_key string")


def approx_split_keys(spark: SparkSession, data_dir: str, regions: int = 8) -> DataFrame:
    """Near-equal split keys from one pass over the request keys."""
    t = Tables(spark, data_dir)
    keys = rg.approx_quantile_keys(t.risk_results.select(F.col("req_id").alias("row_key")), regions)
    return spark.createDataFrame([(i, k) for i, k in enumerate(keys, start=1)],
                                 "split_index int, split_key string")


def _ranges_frame(spark: SparkSession, ranges: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame([(i, s, e, c) for i, (s, e, c) in enumerate(ranges)],
                                 "region_id int, start_key string, end_key string, keys long")


def split_oversized_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halve risk-table regions over ceil(n / 10) keys at their median, repeatedly.

    Splitting only depends on key counts, so the plan is worked out on the
    region counts (one number per region) and the cut keys are then fetched
    by rank from the ranked key set in one pass.
    """
    t = Tables(spark, data_dir)
    regions = t.regions(RISK_TABLE)
    keys = _keys(t)
    counts = rg.region_key_counts(keys, regions)
    n = sum(counts)
    limit = -(-n // 10)
    cuts = rg.split_plan(counts, limit)
    wanted = sorted({c for region_cuts in cuts for c in region_cuts})
    found = {}
    if wanted:
        found = rg.keys_at_ranks(rg.rank_keys(keys), wanted)
    out, lo = [], 0
    for region, c, region_cuts in zip(regions, counts, cuts):
        edges = [region.start_key] + [found[x] for x in region_cuts] + [region.end_key]
        bounds = [lo] + region_cuts + [lo + c]
        for j in range(len(edges) - 1):
            out.append((edges[j], edges[j + 1], bounds[j + 1] - bounds[j]))
        lo += c
    return _ranges_frame(spark, out)


def merge_undersized_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent risk-table regions under floor(n / 20) keys, repeatedly."""
    t = Tables(spark, data_dir)
    regions = t.regions(RISK_TABLE)
    counts = rg.region_key_counts(_keys(t), regions)
    minimum = sum(counts) // 20
    out = []
    for first, last in rg.merge_plan(counts, minimum):
        out.append((regions[first].start_key, regions[last].end_key,
                    sum(counts[first:last + 1])))
    return _ranges_frame(spark, out)


_PLACED_KEYS_SQL = """
WITH k AS (SELECT DISTINCT req_id AS row_key FROM risk_results),
b AS (SELECT * FROM region_bounds WHERE table_name = 'txn_risk')
"""

ASSIGN_REGIONS_SQL = _PLACED_KEYS_SQL + """
SELECT k.row_key, b.region_id FROM k JOIN b
  ON (b.start_key = '' OR k.row_key >= b.start_key) AND (b.end_key = '' OR k.row_key < b.end_key)
"""

LOAD_REGION_SKEW_SQL = """
WITH k AS (SELECT DISTINCT req_id AS row_key FROM risk_results
           WHERE trn_time > TIMESTAMP '2019-10-01' AND trn_time < TIMESTAMP '2019-11-01'),
b AS (SELECT * FROM region_bounds WHERE table_name = 'txn_risk'),
c AS (SELECT b.region_id, count(k.row_key) AS row_keys FROM b LEFT JOIN k
        ON (b.start_key = '' OR k.row_key >= b.start_key) AND (b.end_key = '' OR k.row_key < b.end_key)
      GROUP BY b.region_id)
SELECT region_id, row_keys, row_keys * 67 AS cells,
       coalesce(row_keys / nullif(sum(row_keys) OVER (), 0), 0.0) AS share FROM c
"""

SORT_BY_ROW_KEY_SQL = """
SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS position
FROM (SELECT DISTINCT req_id AS row_key FROM risk_results)
"""

COMPUTE_SPLIT_KEYS_SQL = """
WITH k AS (SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS pos, count(*) OVER () AS n
           FROM (SELECT DISTINCT req_id AS row_key FROM risk_results)),
s AS (SELECT i, k.row_key FROM range(1, 8) r(i) JOIN k ON k.pos = (i * k.n) // 8)
SELECT CAST(i AS INTEGER) AS split_index, row_key AS split_key FROM s
QUALIFY row_key IS DISTINCT FROM lag(row_key) OVER (ORDER BY i)
"""
