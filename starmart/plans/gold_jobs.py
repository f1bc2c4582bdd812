"""Jobs that store, reload and check the gold tables."""

from __future__ import annotations

import datetime as dt
import hashlib
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.operators import dimensions
from starmart.operators.cleaning import silver_invoices
from starmart.operators.sequence import dense_keys
from starmart.plans.warehouse import Warehouse
from starmart.session import scratch_path
from starmart.sources import gold, layers
from starmart.sources.tables import invoice_lines, schema_spec

COUNT_SCHEMA = "table_name string, rows bigint"
SPLIT_DATE = dt.date(2011, 1, 1)
PII_SECRET_CONF = "spark.starmart.pii.secret"
INCREMENTAL_CUSTOMERS = "Dim_Customer_incremental"


def store_gold(wh: Warehouse, spec: DataFrame, base: str) -> DataFrame:
    """Create missing gold tables from the spec, build every table (which runs
    all checks) before the first write, then replace the four tables. Returns
    the row count stored per table."""
    spark = wh.spark
    gold.create_empty_tables(spark, spec, base, only_missing=True)
    tables = wh.tables()
    counts = [(name, gold.write_table(df, base, name, gold.GOLD_SCHEMAS[name])) for name, df in tables.items()]
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def create_empty_tables(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Zero-row typed tables from the declared spec; the resolved spec."""
    base = base or scratch_path(spark, "gold")
    return gold.create_empty_tables(spark, schema_spec(spark, folder), base)


def gold_overwrite(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Replace the stored product dimension; its stored row count."""
    base = base or scratch_path(spark, "gold")
    dim = Warehouse.from_folder(spark, folder).dim_product
    rows = gold.write_table(dim, base, "Dim_Product", gold.GOLD_SCHEMAS["Dim_Product"])
    return spark.createDataFrame([("Dim_Product", rows)], COUNT_SCHEMA)


def gold_multi_day_load(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Build and store the four gold tables from the silver of every day."""
    base = base or scratch_path(spark, "gold")
    return store_gold(Warehouse.from_folder(spark, folder), schema_spec(spark, folder), base)


def gold_scan(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Store the warehouse, then read the stored fact back with its schema."""
    base = base or scratch_path(spark, "gold")
    gold_multi_day_load(spark, folder, base)
    return gold.read_table(spark, base, "Fact_Invoice")


def built_columns(tables: dict[str, DataFrame]) -> list[tuple[str, str, str]]:
    """(table, column, simple type) for the columns of built tables."""
    return [(name, f.name, f.dataType.simpleString()) for name, df in tables.items() for f in df.schema.fields]


def gold_schema_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against built gold columns: ok, missing, extra or type."""
    declared = gold.resolved_spec(schema_spec(spark, folder)).select(
        "table_name", "column_name", F.col("spark_type").alias("declared_type")
    )
    built = spark.createDataFrame(
        built_columns(Warehouse.from_folder(spark, folder).tables()),
        "table_name string, column_name string, built_type string",
    )
    joined = declared.join(built, ["table_name", "column_name"], "full_outer")
    status = (
        F.when(F.col("built_type").isNull(), "missing")
        .when(F.col("declared_type").isNull(), "extra")
        .when(F.col("declared_type") == F.col("built_type"), "ok")
        .otherwise("type")
    )
    return joined.select("table_name", "column_name", "declared_type", "built_type", status.alias("status"))


def fact_day_replace(spark: SparkSession, folder: str, base: str | None = None,
                     day: dt.date | None = None) -> DataFrame:
    """Store the fact by load date, reload one day twice, and report the
    stored rows per load date."""
    base = base or scratch_path(spark, "gold")
    path = f"{base}/Fact_Invoice_by_load_date"
    wh = Warehouse.from_folder(spark, folder)
    fact = wh.fact_with(carry=["load_date"])
    layers.write_by_load_date(fact, path)
    day = day or layers.latest_load_date(invoice_lines(spark, folder))
    for _ in range(2):
        replace_fact_day(fact, path, day)
    stored = layers.read_layer(spark, path)
    return stored.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"))


def replace_fact_day(fact: DataFrame, path: str, day: dt.date) -> None:
    """Delete one load date's stored fact rows and insert its new ones."""
    layers.write_by_load_date(fact.where(F.col("load_date") == F.lit(day)), path, [day])


def merge_customers(spark: SparkSession, base: str, silver: DataFrame) -> int:
    """Add the customers of ``silver`` (one or more new load dates) not yet
    in the stored dimension. New members take the next keys in order of their
    first load date, then first line, with that line's country; existing
    members keep key and attributes, so merging several days at once equals
    merging them one by one in date order. The result is a new snapshot, so a
    merge that breaks off changes nothing and can be run again. Returns the
    number of members added (0 when the days were already merged)."""
    stored = gold.read_stored(spark, base, INCREMENTAL_CUSTOMERS)
    members = silver.groupBy("customer_id").agg(
        F.min("load_date").alias("first_day"), F.min("line_id").alias("first_seen"),
        F.min_by("country", F.col("line_id")).alias("Country"),
    )
    new = members.join(stored, members["customer_id"].eqNullSafe(stored["CustomerID"]), "left_anti")
    top, before = stored.agg(F.coalesce(F.max("CustomerKey"), F.lit(0)), F.count(F.lit(1))).first()
    keyed = dense_keys(new, ["first_day", "first_seen"], "_k")
    added = keyed.select(
        (F.col("_k") + F.lit(top)).cast("int").alias("CustomerKey"), F.col("customer_id").alias("CustomerID"),
        F.lit(None).cast("string").alias("CustomerName"), "Country",
    )
    return gold.write_table(stored.unionByName(added), base, INCREMENTAL_CUSTOMERS) - before


def dimension_upsert(spark: SparkSession, folder: str, base: str | None = None,
                     split: dt.date = SPLIT_DATE, dates_per_merge: int = 31) -> DataFrame:
    """Customer dimension built from days before ``split``, then merged with
    the later load dates in ascending order, ``dates_per_merge`` at a time."""
    base = base or scratch_path(spark, "gold")
    silver = silver_invoices(invoice_lines(spark, folder)).persist()
    first = dimensions.dim_customer(silver.where(F.col("load_date") < F.lit(split)))
    gold.write_table(first, base, INCREMENTAL_CUSTOMERS, gold.GOLD_SCHEMAS["Dim_Customer"])
    later = silver.where(F.col("load_date") >= F.lit(split))
    days = sorted(r["load_date"] for r in later.select("load_date").distinct().collect())
    for i in range(0, len(days), dates_per_merge):
        merge_customers(spark, base, later.where(F.col("load_date").isin(days[i:i + dates_per_merge])))
    silver.unpersist()
    return gold.read_stored(spark, base, INCREMENTAL_CUSTOMERS)


def pii_token(secret: str, column: str = "customer_id"):
    """Opaque token of an id: a keyed SHA-256 digest spelled in letters only,
    so it can never contain a numeric id. Null stays null."""
    salt = hashlib.sha256(secret.encode("utf-8")).hexdigest()
    digest = F.sha2(F.concat(F.lit(salt), F.lit("|"), F.col(column)), 256)
    return F.translate(digest, "0123456789", "ghijklmnop")


def kept_secret(spark: SparkSession, path: str) -> str:
    """The secret stored at ``path``; the first call stores a random one."""
    try:
        kept = spark.read.schema("secret string").parquet(path).first()
    except AnalysisException:
        kept = None
    if kept is None:
        spark.createDataFrame([(token_hex(32),)], "secret string").write.mode("append").parquet(path)
        kept = spark.read.schema("secret string").parquet(path).first()
    return kept["secret"]


def pii_split(spark: SparkSession, folder: str, base: str | None = None, secret: str | None = None) -> DataFrame:
    """Write public silver with customer tokens instead of ids, and the
    restricted id-to-token table separately; returns the restricted table.

    The secret comes from the argument or the session's setting. Without either, a
    random one is kept beside the restricted table, to be guarded like it."""
    base = base or scratch_path(spark, "pii")
    secret = secret or spark.conf.get(PII_SECRET_CONF, None) or kept_secret(spark, f"{base}/customer_ids_secret")
    lines = invoice_lines(spark, folder)
    silver = silver_invoices(lines)
    token = pii_token(secret)
    public = silver.withColumn("customer_token", token).drop("customer_id")
    layers.write_by_load_date(public, f"{base}/silver_public", layers.load_dates(lines))
    restricted = silver.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    restricted.withColumn("customer_token", token).write.mode("overwrite").parquet(f"{base}/customer_ids")
    return spark.read.parquet(f"{base}/customer_ids")
