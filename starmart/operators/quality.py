"""Data-quality counts and the checks that guard each load.

Checks return a DataFrame of violations; :func:`enforce` turns a non-empty
result into a :class:`CheckFailedError`. The checks are actions because a lazy
assertion that no output column uses would be pruned away.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.errors import CheckFailedError
from starmart.functions.text import SOURCE_COLUMNS
from starmart.operators.cleaning import BATCH, dedup_groups, staged_lines, typed_groups

QUALITY_COLUMNS = (
    "load_date", "rows_in", "bad_dates", "missing_keys", "dup_key_rows",
    "dup_rows", "rows_after_dedup", "invalid_measures", "rows_out",
)


def enforce(violations: DataFrame, message: str, sample: int = 5) -> None:
    """Raise when ``violations`` has any row; only a few rows reach the driver."""
    rows = violations.limit(sample).collect()
    if rows:
        shown = "; ".join(str(r.asDict()) for r in rows)
        raise CheckFailedError(f"{message}: {shown}", [r.asDict() for r in rows])


def enforce_zero(counts: DataFrame, count_column: str, message: str) -> None:
    """Raise when any row of a count report has a positive count."""
    enforce(counts.where(F.col(count_column) > 0), message)


def duplicate_key_count(df: DataFrame, key: str = "invoice", by=()) -> DataFrame:
    """Rows whose ``key`` value occurs on two or more rows (every such row
    counts; null is one value), optionally per group ``by``."""
    by = list(by)
    per_key = df.groupBy(*by, key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("dup_key_rows")
    )


def duplicate_row_count(df: DataFrame, columns=SOURCE_COLUMNS, by=()) -> DataFrame:
    """Rows that have at least one identical twin in ``columns`` (nulls equal)."""
    by = list(by)
    per_tuple = df.groupBy(*by, *columns).agg(F.count(F.lit(1)).alias("n"))
    return per_tuple.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("dup_rows")
    )


def quality_counts(lines: DataFrame, drop_missing_key: bool = True) -> DataFrame:
    """Per load date, the row counts each cleaning step produces; every count
    is taken on the rows that survived the previous step."""
    staged = staged_lines(lines)
    arrival = staged.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~F.col("ok_date")).alias("bad_dates"),
        F.count_if(F.col("ok_date") & ~F.col("ok_key")).alias("missing_keys")
        if drop_missing_key else F.lit(0).cast("long").alias("missing_keys"),
    )
    groups = typed_groups(dedup_groups(staged, drop_missing_key, ["invoice"]))
    dedup = groups.groupBy(BATCH).agg(
        F.sum(F.when(F.col("copies") > 1, F.col("copies")).otherwise(0)).alias("dup_rows"),
        F.count(F.lit(1)).alias("rows_after_dedup"),
        F.count_if(~F.col("ok_measures")).alias("invalid_measures"),
    )
    per_invoice = groups.groupBy(BATCH, "invoice").agg(F.sum("copies").alias("n"))
    keys = per_invoice.groupBy(BATCH).agg(
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("dup_key_rows")
    )
    out = arrival.join(dedup, BATCH, "left").join(keys, BATCH, "left")
    zero = F.lit(0).cast("long")
    out = out.withColumns({
        c: F.coalesce(F.col(c).cast("long"), zero)
        for c in ("dup_key_rows", "dup_rows", "rows_after_dedup", "invalid_measures")
    })
    out = out.withColumn("rows_out", F.col("rows_after_dedup") - F.col("invalid_measures"))
    return out.select(*QUALITY_COLUMNS)


def rejected_lines(lines: DataFrame, drop_missing_key: bool = True) -> DataFrame:
    """Every line cleaning drops, with ``reason``: the first step that removed
    it (bad_date, missing_key, duplicate or invalid_measure), and its source
    fields as delivered."""
    staged = staged_lines(lines)
    groups = typed_groups(dedup_groups(staged, drop_missing_key))
    survivors = groups.select("line_id", F.col("ok_measures").alias("_ok_measures"))
    raw = lines.select("line_id", *[F.col(c).alias(f"src_{c}") for c in SOURCE_COLUMNS])
    tagged = staged.select("line_id", "load_date", "ok_date", "ok_key").join(survivors, "line_id", "left")
    missing = ~F.col("ok_key") if drop_missing_key else F.lit(False)
    reason = (
        F.when(~F.col("ok_date"), "bad_date")
        .when(missing, "missing_key")
        .when(F.col("_ok_measures").isNull(), "duplicate")
        .when(~F.col("_ok_measures"), "invalid_measure")
    )
    rejected = tagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
    rejected = rejected.join(raw, "line_id")
    return rejected.select(
        "line_id", "load_date", "reason",
        *[F.col(f"src_{c}").alias(c) for c in SOURCE_COLUMNS],
    )


def repeated_values(df: DataFrame, table_name: str, columns) -> DataFrame:
    """Per key column, the number of distinct values found on more than one
    row (two nulls count as one repeated value)."""
    parts = []
    for c in columns:
        per_value = df.groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_value.agg(F.count_if(F.col("n") > 1).alias("repeated_values")).select(
                F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), "repeated_values"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_unique(df: DataFrame, table_name: str, columns) -> None:
    """Fail when a surrogate or natural key column repeats a value."""
    enforce_zero(repeated_values(df, table_name, columns), "repeated_values",
                 f"{table_name} repeats a key value")


def many_to_one_report(lookups) -> DataFrame:
    """For each ``(lookup, dimension, join_column)``, the number of join-key
    values held by more than one dimension row; null counts as a value."""
    parts = []
    for lookup, dim, column in lookups:
        per_value = dim.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_value.agg(F.count_if(F.col("n") > 1).alias("repeated_keys")).select(
            F.lit(lookup).alias("lookup"), F.lit(column).alias("join_column"),
            F.col("repeated_keys").cast("long"),
        ))
    return reduce(DataFrame.unionByName, parts)


def check_many_to_one(lookups) -> None:
    """Reject lookups whose dimension repeats a join key, even an unused one."""
    enforce_zero(many_to_one_report(lookups), "repeated_keys", "dimension repeats a join key")
