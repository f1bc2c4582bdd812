"""Cleaning of raw invoice lines into typed silver lines.

Each load date is a batch cleaned on its own, in a fixed rule order:

1. missing-value tokens become null;
2. the sale time is parsed and lines whose time does not parse are dropped;
3. lines without an invoice number are dropped (a single space is kept);
4. lines equal in all eight source fields (sale time compared as parsed) keep
   only the first-seen copy, the one with the smallest ``line_id``;
5. quantity and price become doubles;
6. lines whose quantity or price is missing or not above zero are dropped.

The data path has a single shuffle: the aggregation of step 4, which combines
map-side, so a group of copies holding a large share of the rows costs no more
than any other group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_by_layouts, with_numbers, with_parsed_timestamp
from starmart.functions.text import SOURCE_COLUMNS, null_na_tokens

ORDER = "line_id"
BATCH = "load_date"
SILVER_COLUMNS = ("line_id", "load_date", *SOURCE_COLUMNS)
MEASURES = ("quantity", "price")


def parse_dates(df: DataFrame, column: str = "invoice_date", layouts=None) -> DataFrame:
    """Replace the sale-time text by its parsed ``timestamp_ntz`` (null on failure). ``layouts``
    is an ordered list such as ``["d/M/yyyy H:mm"]`` to read times with instead of the usual ones."""
    if layouts:
        return df.withColumn(column, parse_by_layouts(column, layouts)["parsed"])
    return with_parsed_timestamp(df, column)


def drop_bad_timestamps(df: DataFrame, column: str = "invoice_date") -> DataFrame:
    """Keep rows whose (already parsed) timestamp is present."""
    return df.where(F.col(column).isNotNull())


def has_key(key: str = "invoice") -> Column:
    """True when the key is neither null nor the empty string; spaces count."""
    k = F.col(key)
    return k.isNotNull() & (k != F.lit(""))


def drop_missing_key(df: DataFrame, key: str = "invoice", keep_missing: bool = False) -> DataFrame:
    """Drop rows without a key value, unless ``keep_missing`` asks to keep all."""
    return df if keep_missing else df.where(has_key(key))


def keep_first(df: DataFrame, keys, order: str = ORDER) -> DataFrame:
    """One row per group of ``keys`` (null is a group value): the whole row with
    the smallest ``order``. Computed as an aggregation, so the choice is exact
    and combines map-side before the shuffle."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    aggs = [F.min(order).alias(order)]
    if rest:
        aggs.append(F.min_by(F.struct(*rest), F.col(order)).alias("_first"))
    grouped = df.groupBy(*keys).agg(*aggs)
    if rest:
        grouped = grouped.select(*keys, order, "_first.*")
    return grouped.select(*df.columns)


def coerce_measures(df: DataFrame, columns=MEASURES) -> DataFrame:
    """Convert measure texts to doubles; unparsable or non-finite give null."""
    return with_numbers(df, columns)


def positive_measures(columns=MEASURES) -> Column:
    """True when every measure is present and above zero."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & (F.col(c) > 0)
    return cond


def filter_positive_measures(df: DataFrame, columns=MEASURES) -> DataFrame:
    """Keep rows whose measures are all valid positive numbers."""
    return df.where(positive_measures(columns))


def staged_lines(lines: DataFrame, layouts=None) -> DataFrame:
    """Steps 1 and 2 as flags: tokens nulled, ``invoice_date`` parsed, plus
    ``ok_date`` and ``ok_key`` telling whether steps 2 and 3 keep the row."""
    staged = parse_dates(null_na_tokens(lines.select(*SILVER_COLUMNS)), layouts=layouts)
    return staged.withColumns({
        "ok_date": F.col("invoice_date").isNotNull(),
        "ok_key": has_key("invoice"),
    })


def _digest(columns) -> Column:
    """128 bits that tell apart different values of the text ``columns``, null and empty ones included."""
    fields = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.substring(F.unhex(F.sha2(F.concat(*fields), 256)), 1, 16)


def dedup_groups(staged: DataFrame, drop_missing: bool = True, columns=SOURCE_COLUMNS) -> DataFrame:
    """Step 4 over rows that passed steps 2 and 3: one row per batch and
    distinct eight-field tuple, with its first ``line_id`` and ``copies``.

    ``columns`` are the source fields that the caller needs. The texts of the others are
    compared by a digest, which keeps them out of the shuffle.

    Whether a tuple passed steps 2 and 3 is a function of its fields, so it is
    computed inside the aggregation and filtered after it, and the parsed sale
    time is returned as an aggregate of its own grouping key. Filters on
    either therefore stay after the deduplication instead of being copied
    into the scan, where they would parse every sale time a second time.
    """
    keep = F.col("ok_date") & F.col("ok_key") if drop_missing else F.col("ok_date")
    needed = [c for c in SOURCE_COLUMNS if c in columns]
    # Measures are returned as numbers, so their texts are only compared.
    texts = needed if len(needed) == len(SOURCE_COLUMNS) else [c for c in needed if c not in MEASURES]
    keys = [BATCH, "_ts_key", *[c for c in texts if c != "invoice_date"]]
    compared = [c for c in SOURCE_COLUMNS if c != "invoice_date" and c not in texts]
    if compared:
        staged = staged.withColumn("_compared", _digest(compared))
        keys.append("_compared")
    staged = with_numbers(
        staged.withColumns({"_ts_key": F.col("invoice_date"), "_quantity": F.col("quantity"),
                            "_price": F.col("price")}),
        ["_quantity", "_price"],
    )
    grouped = staged.groupBy(*keys).agg(
        F.min(ORDER).alias(ORDER), F.count(F.lit(1)).alias("copies"),
        F.max("_ts_key").alias("invoice_date"), F.min(keep.cast("int")).alias("_keep"),
        F.max("_quantity").alias("_quantity"), F.max("_price").alias("_price"),
    )
    return grouped.where(F.col("_keep") == 1).select(BATCH, *texts, ORDER, "copies", "_quantity", "_price")


def typed_groups(groups: DataFrame) -> DataFrame:
    """Steps 5 and 6 as a flag: measures as doubles plus ``ok_measures``. The
    numbers were converted before grouping and come out of the aggregation,
    so a filter on them is not copied back into the scan."""
    typed = groups.withColumns({"quantity": F.col("_quantity"), "price": F.col("_price")})
    return typed.drop("_quantity", "_price").withColumn("ok_measures", positive_measures())


def silver_invoices(lines: DataFrame, drop_missing_key: bool = True, layouts=None, columns=SOURCE_COLUMNS) -> DataFrame:
    """Clean raw invoice lines (ten text columns) into silver lines; ``layouts`` as in :func:`parse_dates`.
    The lines are the same whichever ``columns`` are asked for; fewer make cleaning cheaper."""
    groups = dedup_groups(staged_lines(lines, layouts), drop_missing_key, columns)
    silver = typed_groups(groups).where("ok_measures")
    return silver.select(*[c for c in SILVER_COLUMNS if c not in SOURCE_COLUMNS or c in columns])
