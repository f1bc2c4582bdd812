"""Missing-value tokens and text helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts that mean "missing" in delivered files: a field equal to one of these,
# exactly and with case kept, is read as null. The empty string is the first.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Source fields of an invoice line, in the order of the delivered header.
SOURCE_COLUMNS = (
    "invoice", "stock_code", "description", "quantity",
    "invoice_date", "price", "customer_id", "country",
)

# Header names of the delivered CSV files, aligned with SOURCE_COLUMNS.
CSV_HEADER = (
    "Invoice", "StockCode", "Description", "Quantity",
    "InvoiceDate", "Price", "Customer ID", "Country",
)


def null_if_na(c: Column) -> Column:
    """Null when the text is exactly one of the missing-value tokens."""
    return F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def null_na_tokens(df: DataFrame, columns=SOURCE_COLUMNS) -> DataFrame:
    """Replace missing-value tokens by null in the given text columns."""
    return df.withColumns({c: null_if_na(F.col(c)) for c in columns})
