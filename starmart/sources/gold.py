"""Gold tables: the declared schema spec and snapshot storage.

Each gold table lives under ``<base>/<Name>/version=<n>/``. A write adds a
new snapshot and readers take the newest committed one, so replacing a table
never leaves it unreadable: until the new snapshot commits, readers still see
the previous one. Older snapshots are left in place for a retention job.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.errors import MissingInputError, SchemaSpecError

# Declared type names and the Spark types they resolve to.
DECLARED_TYPES = {
    "int32": T.IntegerType(),
    "int16": T.ShortType(),
    "int8": T.ByteType(),
    "float64": T.DoubleType(),
    "string": T.StringType(),
    "timestamp[s]": T.TimestampNTZType(),
}

# Stored gold schemas: the declared columns plus those the reports need
# (calendar date, line id, unit price and line total).
GOLD_SCHEMAS = {
    "Dim_Date": T.StructType([
        T.StructField("DateKey", T.IntegerType()), T.StructField("InvoiceDate", T.DateType()),
        T.StructField("Year", T.ShortType()), T.StructField("Month", T.ByteType()),
        T.StructField("Day", T.ByteType()),
    ]),
    "Dim_Customer": T.StructType([
        T.StructField("CustomerKey", T.IntegerType()), T.StructField("CustomerID", T.StringType()),
        T.StructField("CustomerName", T.StringType()), T.StructField("Country", T.StringType()),
    ]),
    "Dim_Product": T.StructType([
        T.StructField("ProductKey", T.IntegerType()), T.StructField("ProductID", T.StringType()),
        T.StructField("Description", T.StringType()), T.StructField("Price", T.DoubleType()),
    ]),
    "Fact_Invoice": T.StructType([
        T.StructField("line_id", T.LongType()), T.StructField("DateKey", T.IntegerType()),
        T.StructField("CustomerKey", T.IntegerType()), T.StructField("ProductKey", T.IntegerType()),
        T.StructField("Quantity", T.DoubleType()), T.StructField("Price", T.DoubleType()),
        T.StructField("LineTotal", T.DoubleType()),
    ]),
}


def resolved_spec(spec: DataFrame) -> DataFrame:
    """The spec's distinct rows with ``spark_type``, the resolved type's simple
    name (null for an unknown type name)."""
    mapping = F.create_map(*[x for name, t in DECLARED_TYPES.items()
                             for x in (F.lit(name), F.lit(t.simpleString()))])
    return spec.select("table_name", "ordinal", "column_name", "type_name").distinct().select(
        "table_name", "ordinal", "column_name", F.try_element_at(mapping, F.col("type_name")).alias("spark_type"),
    )


def declared_schemas(spec: DataFrame) -> dict[str, T.StructType]:
    """Table name to declared schema. The spec is configuration of a few rows,
    so it is read on the driver; an empty spec or unknown type fails."""
    rows = spec.select("table_name", "ordinal", "column_name", "type_name").distinct().collect()
    if not rows:
        raise SchemaSpecError("the schema spec is empty")
    unknown = sorted({r["type_name"] for r in rows if r["type_name"] not in DECLARED_TYPES})
    if unknown:
        raise SchemaSpecError(f"unknown type name(s) in the schema spec: {unknown}")
    tables: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r["table_name"], r["ordinal"])):
        tables.setdefault(r["table_name"], []).append(
            T.StructField(r["column_name"], DECLARED_TYPES[r["type_name"]])
        )
    return {name: T.StructType(fields) for name, fields in tables.items()}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def snapshots(spark: SparkSession, base: str, name: str) -> list[int]:
    """Committed snapshot versions of a table, oldest first. A write that broke off has
    no success marker and doesn't count."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    marker = hadoop.Path(f"{table_path(base, name)}/version=*/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker) or ()
    return sorted(int(f.getPath().getParent().getName().removeprefix("version=")) for f in found)


def write_table(df: DataFrame, base: str, name: str, schema: T.StructType | None = None) -> int:
    """Store ``df`` as the new snapshot of ``name`` (conformed to ``schema``
    when given) and return the number of rows stored."""
    spark = df.sparkSession
    frame = df.to(schema) if schema is not None else df
    version = time.time_ns() // 1000
    existing = snapshots(spark, base, name)
    if existing and version <= existing[-1]:
        version = existing[-1] + 1
    target = f"{table_path(base, name)}/version={version}"
    frame.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).count()


def read_snapshot(spark: SparkSession, base: str, name: str, version: int) -> DataFrame:
    """One snapshot of a table, by its version."""
    return spark.read.parquet(f"{table_path(base, name)}/version={version}")


def latest_snapshot(spark: SparkSession, base: str, name: str) -> str:
    """Path of the newest committed snapshot; fails naming a missing table."""
    versions = snapshots(spark, base, name)
    if not versions:
        raise MissingInputError(f"gold table {name!r} does not exist under {base}")
    return f"{table_path(base, name)}/version={versions[-1]}"


def read_stored(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The newest snapshot of a gold table with the schema it was written with."""
    return spark.read.parquet(latest_snapshot(spark, base, name))


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest snapshot of a gold table read with ``schema``, by default the
    warehouse's stored schema for that name; fails naming a missing table."""
    target = latest_snapshot(spark, base, name)
    schema = schema or GOLD_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(target)


def register_views(spark: SparkSession, base: str) -> None:
    """Make the newest snapshots of the warehouse's tables available to SQL under their
    own names, for this session. Call it again after a load to see the new data."""
    for name in GOLD_SCHEMAS:
        read_table(spark, base, name).createOrReplaceTempView(name)


def create_empty_tables(spark: SparkSession, spec: DataFrame, base: str, only_missing: bool = False) -> DataFrame:
    """Write one zero-row typed table per spec table (replacing existing ones
    unless ``only_missing``) and return the resolved spec. The spec is
    validated in full before anything is written."""
    schemas = declared_schemas(spec)
    for name, schema in schemas.items():
        if only_missing and snapshots(spark, base, name):
            continue
        write_table(spark.createDataFrame([], schema), base, name)
    return resolved_spec(spec)
