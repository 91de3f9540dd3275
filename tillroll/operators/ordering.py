"""Global order without a single-task window.

A bare ``Window.orderBy`` sends every row to one task.  Instead the rows are
range-partitioned on a unique sort key, stored once with a reliable
checkpoint (so a lost executor cannot re-sample the ranges and shift the
numbers), and numbered inside each range.  The per-range sizes form a table
with one row per partition, which is small by construction and is broadcast
as offsets.

The helpers here give:

* ``with_positions``   1-based position of every row in a global order, and
                       optionally the running sum of a weight
* ``neighbour`` / ``running``  the row before or after, and running figures, over
                       the edges of the ranges
* ``with_group_running_sum``  running sum inside a group that may be huge
                       (one customer holding a third of all rows), without
                       a window partitioned by that group
* ``rank_buckets``     quantile buckets by rank (1 + ceil-scaled rank)
* ``exact_quantiles``  interpolated percentiles from (group, value, count)
                       tables, distributed, with no single buffer holding
                       every distinct value
* ``head_rows`` / ``sample_rows``  edge rows and a seeded sample
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

_PART = "_part"
_MONO = "_mono"
_LOCAL = "_local_pos"


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _range_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    pos_col: str = "_pos",
    weight: str | None = None,
    cum_col: str = "_cum",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``pos_col``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique column); ties would
    make the numbering depend on the partitioning.  With ``weight``, also add
    ``cum_col``: the sum of ``weight`` over all rows up to and including this
    one.  Adds helper column ``_part`` (the range partition).
    """
    order_cols = _cols(order)
    n = _range_partitions(df, partitions)
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MONO, F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    # monotonically_increasing_id = partition index << 33 | row index in partition.
    local = F.col(_MONO).bitwiseAND(F.lit((1 << 33) - 1)) + F.lit(1)
    ranged = ranged.withColumn(_LOCAL, local).drop(_MONO)

    aggs = [F.count(F.lit(1)).alias("_rows")]
    if weight:
        aggs.append(F.sum(F.col(weight)).alias("_weight"))
    sizes = ranged.groupBy(_PART).agg(*aggs)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_rows_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    keep = [_PART, "_rows_before"]
    if weight:
        offsets = offsets.withColumn("_weight_before", F.coalesce(F.sum("_weight").over(before), F.lit(0)))
        keep.append("_weight_before")
    out = ranged.join(F.broadcast(offsets.select(*keep)), _PART)
    out = out.withColumn(pos_col, F.col("_rows_before") + F.col(_LOCAL))
    if weight:
        w = Window.partitionBy(_PART).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn(cum_col, F.col("_weight_before") + F.sum(F.col(weight)).over(w))
        out = out.drop("_weight_before")
    return out.drop("_rows_before", _LOCAL)


def _across(df: DataFrame, edge: Column, carried: Column, name: str) -> DataFrame:
    """Add ``name``: what ``carried`` finds, in the order of the ranges, among the ``_edge`` values of all ranges."""
    edges = df.groupBy(_PART).agg(edge.alias("_edge")).select(_PART, carried.alias(name))
    return df.join(F.broadcast(edges), _PART)


def neighbour(df: DataFrame, value: Column, out: str, ahead: bool = False, pos_col: str = "_pos") -> DataFrame:
    """Add ``out``: ``value`` of the row before, or ``ahead``, in the order that ``with_positions`` gave ``df``.

    ``value`` is never null (a struct, for instance); ``out`` is null where there is no such row.  The last or
    first value of each range goes over its edge in a table of one row per range.
    """
    shift, pick = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    df = _across(df, pick(value, F.col(pos_col)), shift("_edge").over(Window.orderBy(_PART)), "_beyond")
    inside = Window.partitionBy(_PART).orderBy(pos_col)
    return df.withColumn(out, F.coalesce(shift(value).over(inside), F.col("_beyond"))).drop("_beyond")


def running(df: DataFrame, value: Column, out: str, largest: bool = False, pos_col: str = "_pos") -> DataFrame:
    """Add ``out``: the sum of ``value``, or the ``largest``, up to and with each row in the order of ``with_positions``."""
    total = F.max if largest else F.sum
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    df = _across(df, total(value), total("_edge").over(earlier), "_before")
    inside = total(value).over(Window.partitionBy(_PART).orderBy(pos_col).rowsBetween(Window.unboundedPreceding, 0))
    both = F.greatest("_before", inside) if largest else F.coalesce("_before", F.lit(0)) + inside
    return df.withColumn(out, both).drop("_before")


def with_group_running_sum(
    df: DataFrame,
    group: str,
    order: Sequence[Column | str],
    weight: str,
    out_col: str,
    pos_col: str = "_pos",
    partitions: int | None = None,
) -> DataFrame:
    """Running sum of ``weight`` within ``group`` along ``order``, plus the global position.

    The global order is (group, order...).  Each range partition sums its own
    stretch of a group with a window partitioned by (partition, group), whose
    size is bounded by the range, and a group that spans ranges takes a carry
    from the earlier ranges.  Carries come from a table with at most two rows
    per range partition (its first and last group), so no step ever holds a
    whole group.
    """
    order_cols = [F.col(group).asc_nulls_last()] + _cols(order)
    pos = with_positions(df, order_cols, pos_col=pos_col, partitions=partitions)

    w = (
        Window.partitionBy(_PART, group)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    pos = pos.withColumn("_local_sum", F.sum(F.col(weight)).over(w))

    # First and last group of each range partition (one row per partition).
    ends = pos.groupBy(_PART).agg(
        F.min_by(F.col(group), F.col(pos_col)).alias("_first_group"),
        F.max_by(F.col(group), F.col(pos_col)).alias("_last_group"),
        F.min(F.col(pos_col)).alias("_first_pos"),
    )
    boundary = ends.select(_PART, F.col("_first_group").alias("_g")).unionByName(
        ends.select(_PART, F.col("_last_group").alias("_g"))
    ).distinct()
    # Weight of each boundary group inside each partition (<= 2 rows per partition).
    part_sums = (
        pos.join(
            F.broadcast(boundary),
            (pos[_PART] == boundary[_PART]) & pos[group].eqNullSafe(boundary["_g"]),
            "left_semi",
        )
        .groupBy(_PART, group)
        .agg(F.sum(F.col(weight)).alias("_part_sum"))
    )
    earlier = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carries = part_sums.withColumn("_carry", F.coalesce(F.sum("_part_sum").over(earlier), F.lit(0)))
    first_carry = ends.join(
        carries.withColumnRenamed(_PART, "_cpart"),
        (ends[_PART] == F.col("_cpart")) & ends["_first_group"].eqNullSafe(carries[group]),
        "left",
    ).select(_PART, "_first_group", F.coalesce(F.col("_carry"), F.lit(0)).alias("_carry"))

    out = pos.join(F.broadcast(first_carry), _PART)
    carry = F.when(F.col(group).eqNullSafe(F.col("_first_group")), F.col("_carry")).otherwise(F.lit(0))
    out = out.withColumn(out_col, F.col("_local_sum") + carry)
    return out.drop("_local_sum", "_first_group", "_carry", _PART)


def rank_bucket(rank: Column, n: Column, q: int) -> Column:
    """Bucket 1..q of rank r among n: max(1, ceil((r-1)*q/(n-1))), 1 when n is 1."""
    num = (rank - 1) * q
    den = n - 1
    ceil = F.when(den > 0, F.floor((num + den - 1) / den))
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil)).cast("bigint")


def rank_buckets(
    long_df: DataFrame, group: str, value: str, tiebreak: str, q: int, out_col: str
) -> DataFrame:
    """Bucket every row of ``long_df`` by its rank of ``value`` within ``group``.

    Ranks order by value, ties by ``tiebreak`` (unique within a group).  All
    groups are ranked in one global ordering, so several measures cost one
    sort.
    """
    ranked = with_positions(long_df, [group, value, tiebreak], pos_col="_gpos").drop(_PART)
    sizes = ranked.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.withColumn(
        "_start",
        F.coalesce(F.sum("_n").over(Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    out = ranked.join(F.broadcast(starts), group)
    out = out.withColumn(out_col, rank_bucket(F.col("_gpos") - F.col("_start"), F.col("_n"), q))
    return out.drop("_gpos", "_n", "_start")


def exact_quantiles(
    counts: DataFrame, group: str, value: str, count: str, probs: Sequence[float]
) -> DataFrame:
    """Linearly interpolated percentiles at position p*(m-1) of each group's sorted values.

    ``counts`` holds (group, value, count) with non-null values; the groups
    are few (columns or measures), the values may be many.  Returns
    (group, ``p``, ``q``) with one row per group with values and per p.
    """
    ranked = with_positions(counts, [group, value], pos_col="_vpos", weight=count, cum_col="_cum")
    totals = ranked.groupBy(group).agg(F.sum(count).alias("_m"))
    totals = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_m").over(Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    targets = (
        totals.filter(F.col("_m") > 0)
        .select(group, "_m", "_offset", F.explode(probs_arr).alias("p"))
        .withColumn("_at", F.col("p") * (F.col("_m") - 1))
        .withColumn("_lo", F.floor("_at"))
        .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_m") - 1))
        .withColumn("_frac", F.col("_at") - F.col("_lo"))
    )
    wanted = targets.select(
        F.col(group).alias("_wg"), F.col("p").alias("_wp"), "_offset",
        F.explode(F.array(F.col("_lo"), F.col("_hi"))).alias("_k"),
    ).distinct()
    # Value whose 0-based index range [cum - count, cum) holds k (indices are within the group).
    # ``wanted`` has at most two rows per (group, p): a bounded broadcast.
    hit = ranked.join(
        F.broadcast(wanted),
        (F.col(group) == F.col("_wg"))
        & (F.col("_cum") - F.col(count) - F.col("_offset") <= F.col("_k"))
        & (F.col("_k") < F.col("_cum") - F.col("_offset")),
    ).select("_wg", "_wp", "_k", F.col(value).alias("_v"))
    lo = hit.select(F.col("_wg").alias("_lg"), F.col("_wp").alias("_lp"), F.col("_k").alias("_lk"), F.col("_v").alias("_lv"))
    hi = hit.select(F.col("_wg").alias("_hg"), F.col("_wp").alias("_hp"), F.col("_k").alias("_hk"), F.col("_v").alias("_hv"))
    res = (
        targets.join(lo, (F.col(group) == F.col("_lg")) & (F.col("p") == F.col("_lp")) & (F.col("_lo") == F.col("_lk")))
        .join(hi, (F.col(group) == F.col("_hg")) & (F.col("p") == F.col("_hp")) & (F.col("_hi") == F.col("_hk")))
        .select(group, "p", (F.col("_lv") + (F.col("_hv") - F.col("_lv")) * F.col("_frac")).alias("q"))
    )
    return res


def quantiles_wide(
    long_df: DataFrame, group: str, value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Exact percentiles of ``value`` per ``group`` as one row per group with a column per name."""
    counts = long_df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    q = exact_quantiles(counts, group, value, "_c", probs)
    aggs = [F.max(F.when(F.col("p") == float(p), F.col("q"))).alias(name) for p, name in zip(probs, names)]
    return q.groupBy(group).agg(*aggs)


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Number rows 1..n in file order, unless ``df`` already has ``name``.

    File order is (file path, split start, position inside the split); the
    position comes from ``monotonically_increasing_id`` captured at the
    scan, which increases inside each split.  Dense numbers then come from
    the distributed global ordering.
    """
    if name in df.columns:
        return df
    cols = df.columns
    scanned = df.select(
        *cols,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    numbered = with_positions(scanned, ["_file", "_block", "_seq"], pos_col=name).drop(_PART)
    return numbered.select(F.col(name).cast("bigint"), *cols)


def edge_rows(df: DataFrame, order: str, k: int = 5) -> DataFrame:
    """The first and last ``k`` rows by ``order`` with column ``end`` ('head' or 'tail')."""
    head = df.orderBy(F.col(order).asc()).limit(k).withColumn("end", F.lit("head"))
    tail = df.orderBy(F.col(order).desc()).limit(k).withColumn("end", F.lit("tail"))
    return head.unionByName(tail)


def sample_rows(df: DataFrame, key: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Exactly min(k, n) rows, each equally likely, the same for a seed whatever the partitioning.

    Rows are ordered by a seeded 64-bit hash of their unique key; the k
    smallest form the sample (a top-k, not a sort of the table).
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(k).drop("_h")
