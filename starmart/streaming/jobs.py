"""Streaming jobs: bronze ingest, deduplication, daily revenue and quality.

Sources are folders of Parquet files that arrive over time (one trigger reads
``files_per_trigger`` files, so a file is never split between micro-batches).
Every sink is idempotent per micro-batch: a batch writes only its own
partitions (``batch_id``) with dynamic overwrite, so
a batch replayed after a failure rewrites the same rows instead of adding
them again, and the checkpoint makes a restart resume where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.measures import amount, line_value, total
from starmart.functions.text import SOURCE_COLUMNS
from starmart.operators.cleaning import silver_invoices
from starmart.operators.quality import quality_counts
from starmart.sources import csv_files
from starmart.sources.tables import use_enough_partitions, use_small_splits

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

INVOICE_LINES_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("load_date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS]
)
CSV_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("load_date", T.DateType()),
    T.StructField("raw", T.BinaryType()),
])
BRONZE_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS]
    + [T.StructField("load_date", T.DateType()), T.StructField("file_name", T.StringType())]
)


def arriving_files(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int | None = 1) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest first. With ``files_per_trigger`` of
    None, everything that landed since the last batch is one batch."""
    use_small_splits(spark)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def write_batch(df: DataFrame, batch_id: int, path: str, partitions=()) -> None:
    """Store a micro-batch in partitions of its own (below ``partitions``), replacing those
    that an earlier attempt left. Each partition is written by a few tasks."""
    partitions = [*partitions, "batch_id"]
    (df.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partitions).parquet(path))


def for_each_batch(stream: DataFrame, store: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """A writer that gives each batch to ``store``, with shuffles cut to the batch's size."""
    def run(batch: DataFrame, batch_id: int) -> None:
        use_enough_partitions(batch)
        store(batch, batch_id)

    return stream.writeStream.foreachBatch(run)


def run_to_end(stream_writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_bronze_ingest(stream: DataFrame, bronze: str, checkpoint: str) -> None:
    """Parse each arriving batch of whole CSV files and land its records in
    bronze, partitioned by load date and batch; rejected files land nothing."""
    def land(batch: DataFrame, batch_id: int) -> None:
        write_batch(csv_files.csv_records(batch), batch_id, bronze, ["load_date"])

    run_to_end(for_each_batch(stream, land), checkpoint)


def read_stream_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """The bronze table written by :func:`stream_bronze_ingest`."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze).select(*BRONZE_SCHEMA.names)


def _first_lines(lines: DataFrame) -> DataFrame:
    """The smallest ``line_id`` of each key, with its load date."""
    return lines.groupBy("line_hash").agg(
        F.min("line_id").alias("line_id"), F.min_by("load_date", F.col("line_id")).alias("load_date"))


def stream_dedup(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keep, per distinct eight-field line, the smallest ``line_id`` seen so
    far. The running minimum lives in the stream's state store (kept across
    restarts by the checkpoint) under a hash of the fields; each batch writes the keys
    it updated. The state grows with the distinct lines, so it is held in RocksDB,
    which spills to disk."""
    # JSON leaves null fields out, so they differ from empty ones.
    keyed = stream.withColumn("line_hash", F.unhex(F.sha2(F.to_json(F.struct(*SOURCE_COLUMNS)), 256)))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, out)

    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        run_to_end(_first_lines(keyed).writeStream.outputMode("update").foreachBatch(store), checkpoint)
    finally:
        conf.set(STATE_STORE, before)


def read_stream_dedup(spark: SparkSession, out: str) -> DataFrame:
    """Passed lines: the final minimum ``line_id`` of every key."""
    return _first_lines(spark.read.parquet(out)).select("line_id", "load_date")


def stream_daily_revenue(stream: DataFrame, out: str, checkpoint: str, max_lateness_days: int = 2) -> None:
    """Clean each arriving batch of whole load dates as silver, drop lines that
    arrive more than ``max_lateness_days`` after their sale date (counting
    them), and store each batch's revenue and lines per sale day."""
    def store(batch: DataFrame, batch_id: int) -> None:
        silver = silver_invoices(batch, columns=["invoice_date", "quantity", "price"])
        lag = F.datediff(F.col("load_date"), F.to_date("invoice_date"))
        tagged = silver.withColumn("late", lag > max_lateness_days)
        per_day = tagged.groupBy(F.to_date("invoice_date").alias("day"), "late").agg(
            total(line_value()).alias("revenue"), F.count(F.lit(1)).alias("lines")
        )
        write_batch(per_day, batch_id, out)

    run_to_end(for_each_batch(stream, store), checkpoint)


def _per_day(stored: DataFrame) -> DataFrame:
    return stored.groupBy("day").agg(
        amount(total("revenue")).alias("revenue"), F.sum("lines").cast("long").alias("lines")
    )


def read_daily_revenue(spark: SparkSession, out: str) -> DataFrame:
    """Accepted revenue and lines per sale day over all stored batches."""
    return _per_day(spark.read.parquet(out).where(~F.col("late")))


def read_late_lines(spark: SparkSession, out: str) -> DataFrame:
    """Lines dropped for arriving too late and their revenue, per sale day."""
    return _per_day(spark.read.parquet(out).where(F.col("late")))


def stream_quality_counts(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Store the cleaning counts of each arriving batch of whole load dates."""
    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(quality_counts(batch), batch_id, out)

    run_to_end(for_each_batch(stream, store), checkpoint)


def read_quality_counts(spark: SparkSession, out: str) -> DataFrame:
    """The per-load-date counts over all stored batches."""
    return spark.read.parquet(out).drop("batch_id")
