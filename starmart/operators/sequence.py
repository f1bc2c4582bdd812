"""Order-dependent operators that never put a whole group into one task.

Running sums, previous/next-row lookups and dense numbering normally need a
window over an entire group. Here each group is cut into blocks by a column
that grows with the order (for example a range of line ids); the window runs
per block, and the carry between blocks is computed on a per-block summary
that is far smaller than the data. A key holding a third of all rows is thus
spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.errors import CheckFailedError
from starmart.session import reliable_checkpoint

_BLOCK = "_block"
INT_MAX = 2**31 - 1


def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _join_block_summary(df, summary, by, extra_cols):
    """Join a per-(group, block) summary back to rows, null-safe on the group."""
    keys = [*by, _BLOCK]
    renamed = summary.select(*[F.col(c).alias(f"_s_{c}") for c in keys], *extra_cols)
    cond = reduce(
        lambda a, b: a & b,
        [df[c].eqNullSafe(renamed[f"_s_{c}"]) for c in keys],
    )
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_s_{c}" for c in keys])


def running_sums(df: DataFrame, by, order, values, block: Column, inclusive=True) -> DataFrame:
    """Add ``<value>_running``: the sum of each value over the rows of its group
    up to this row in ``order`` (``inclusive``) or before it.

    ``block`` must be non-decreasing in ``order`` within a group.
    """
    by, order, values = list(by), list(order), list(values)
    df = df.withColumn(_BLOCK, block)
    frame_end = Window.currentRow if inclusive else -1
    w = (
        Window.partitionBy(*by, _BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    within = df.select(
        "*", *[F.coalesce(F.sum(v).over(w), F.lit(0)).alias(f"_in_{v}") for v in values]
    )
    totals = df.groupBy(*by, _BLOCK).agg(*[F.sum(v).alias(f"_bt_{v}") for v in values])
    wb = Window.partitionBy(*by).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(
        *by, _BLOCK,
        *[F.coalesce(F.sum(f"_bt_{v}").over(wb), F.lit(0)).alias(f"_carry_{v}") for v in values],
    )
    out = _join_block_summary(within, carries, by, [f"_carry_{v}" for v in values])
    out = out.withColumns({f"{v}_running": F.col(f"_in_{v}") + F.col(f"_carry_{v}") for v in values})
    return out.drop(_BLOCK, *[f"_in_{v}" for v in values], *[f"_carry_{v}" for v in values])


def running_minimum(df: DataFrame, by, order, value: str, block: Column, inclusive=True) -> DataFrame:
    """Add ``<value>_minimum``: the lowest value among the rows of the group up to this
    row in ``order`` (``inclusive``) or before it; null if there is none.

    ``block`` must be non-decreasing in ``order`` within a group."""
    by = list(by)
    df = df.withColumn(_BLOCK, block)
    upto = Window.currentRow if inclusive else -1
    own = Window.partitionBy(*by, _BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    within = df.withColumn("_in", F.min(value).over(own))
    earlier = Window.partitionBy(*by).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    lowest = df.groupBy(*by, _BLOCK).agg(F.min(value).alias("_lowest"))
    carries = lowest.select(*by, _BLOCK, F.min("_lowest").over(earlier).alias("_carry"))
    out = _join_block_summary(within, carries, by, ["_carry"])
    return out.withColumn(f"{value}_minimum", F.least("_in", "_carry")).drop(_BLOCK, "_in", "_carry")


def _states(by, order, fixed: Column, flips: Column) -> dict[str, Column]:
    """For rows that set a state (``fixed``: 0 or 1, else null) or reverse it (``flips``: 0 or 1): what the
    rows before a row (``_before``) and upto it (``_after``) set, null if none does, and how often they
    reverse it, given ``_turns``, the running sum of ``flips``."""
    window = Window.partitionBy(*by).orderBy(*order)
    known = F.when(fixed.isNotNull(), (fixed + F.col("_turns")) % 2)
    earlier = F.last(known, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))
    upto = F.last(known, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    turned = F.col("_turns") - flips
    return {"_before": (earlier + turned) % 2, "_turned": turned % 2, "_after": (upto + F.col("_turns")) % 2}


def carried_state(df: DataFrame, by, order: str, after_off: Column, after_on: Column, block: Column, name: str) -> DataFrame:
    """Add the boolean ``name``: whether a state is on where a row begins, off before the first row of a group.

    ``after_off`` and ``after_on`` tell whether it is on after a row that began with it off or on. The
    columns ``by`` must not be null, and ``block`` must be non-decreasing in ``order``."""
    by = list(by)
    fixed, flips = F.when(after_off == after_on, after_off.cast("int")), (after_off & ~after_on).cast("int")
    df = df.withColumns({_BLOCK: block, "_fixed": fixed, "_flips": flips})
    own = [*by, _BLOCK]
    df = df.withColumn("_turns", F.sum("_flips").over(Window.partitionBy(*own).orderBy(order)))
    df = df.withColumns(_states(own, [order], F.col("_fixed"), F.col("_flips")))
    last = F.max_by(F.struct(F.col("_after").alias("_fixed"), (F.col("_turns") % 2).alias("_flips")), F.col(order))
    blocks = df.groupBy(*own).agg(last.alias("_last")).select(*own, "_last.*")
    blocks = blocks.withColumn("_turns", F.sum("_flips").over(Window.partitionBy(*by).orderBy(_BLOCK)))
    start = _states(by, [_BLOCK], F.col("_fixed"), F.col("_flips"))
    starts = blocks.withColumns(start).select(*own, F.coalesce("_before", "_turned").alias("_start"))
    joined = df.join(starts, own)
    on = F.coalesce(F.col("_before"), (F.col("_start") + F.col("_turned")) % 2) == 1
    return joined.withColumn(name, on).drop(_BLOCK, "_fixed", "_flips", "_turns", "_before", "_turned", "_after", "_start")


def neighbour_values(df: DataFrame, by, order, values, block: Column, direction="previous",
                     prefix=None, among: Column | None = None) -> DataFrame:
    """Add the ``values`` of the previous (or next) row of the same group in
    ``order`` as ``<prefix><value>``, plus ``<prefix>exists``.

    With ``among``, only rows where that condition holds count as neighbours
    (for example "the latest earlier purchase"). Rows are compared by the
    struct of ``order`` columns, which must identify a row within its group.
    """
    by, order, values = list(by), list(order), list(values)
    prefix = prefix if prefix is not None else f"{direction}_"
    previous = direction == "previous"
    eligible = among if among is not None else F.lit(True)
    df = df.withColumn(_BLOCK, block).withColumn("_eligible", eligible)
    payload = F.struct(F.lit(True).alias("exists"), *[F.col(v).alias(v) for v in values])
    candidate = F.when(F.col("_eligible"), payload)
    w = Window.partitionBy(*by, _BLOCK).orderBy(*order)
    if previous:
        near = F.last(candidate, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    else:
        near = F.first(candidate, ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))
    within = df.withColumn("_nb", near)
    key = F.when(F.col("_eligible"), F.struct(*[F.col(c) for c in order]))
    pick = F.max_by if previous else F.min_by
    edge = df.groupBy(*by, _BLOCK).agg(pick(payload, key).alias("_edge"))
    wb = Window.partitionBy(*by).orderBy(_BLOCK)
    if previous:
        carry = F.last("_edge", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1))
    else:
        carry = F.first("_edge", ignorenulls=True).over(wb.rowsBetween(1, Window.unboundedFollowing))
    carries = edge.select(*by, _BLOCK, carry.alias("_carry"))
    out = _join_block_summary(within, carries, by, ["_carry"])
    chosen = F.when(F.col("_nb").isNotNull(), F.col("_nb")).otherwise(F.col("_carry"))
    out = out.withColumn("_chosen", chosen)
    out = out.withColumns({
        f"{prefix}exists": F.coalesce(F.col("_chosen.exists"), F.lit(False)),
        **{f"{prefix}{v}": F.col(f"_chosen.{v}") for v in values},
    })
    return out.drop(_BLOCK, "_nb", "_carry", "_chosen", "_eligible")


def dense_keys(df: DataFrame, order, name: str, partitions: int | None = None) -> DataFrame:
    """Number the rows 1..N in ascending ``order`` (which must be unique) as an
    int column ``name``, without a single-partition window.

    Rows are range-partitioned on ``order`` and checkpointed, which freezes the
    sampled range bounds; per-partition counts (one row per partition) give
    each partition its offset, and a per-partition row number completes the key.
    Keys do not depend on how the input was partitioned.
    """
    order = list(order)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)
    counts = sorted(
        (r["_part"], r["n"]) for r in ranged.groupBy("_part").agg(F.count("*").alias("n")).collect()
    )
    offsets, total = [], 0
    for part, count in counts:
        offsets.append((part, total))
        total += count
    if total > INT_MAX:
        raise CheckFailedError(f"{total} members do not fit an int surrogate key")
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    w = Window.partitionBy("_part").orderBy(*order)
    keyed = ranged.join(F.broadcast(offset_df), "_part").withColumn(
        name, (F.col("_offset") + F.row_number().over(w)).cast("int")
    )
    return keyed.drop("_part", "_offset")
