"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from starmart.errors import MissingInputError

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
DEFAULT_SPLIT = "134217728b"
#: Bytes of a stored table that one task reads. Invoice lines take over twenty times that in memory.
SPLIT_BYTES = 16 << 20
#: Partitions of a shuffle before adaptive execution merges small ones; the number of final partitions if unset.
SHUFFLE_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``; fails with a typed error
    naming the path when it does not exist."""
    path = table_path(folder, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingInputError(f"table {name!r} not found at {path}") from exc
        raise


def spread(df: DataFrame) -> DataFrame:
    """Redistribute a scan that yields fewer partitions than the cluster has
    cores (a few large row groups), so parsing runs on every core. Rows are
    hashed on their first column (a line id), which needs no sort to stay
    deterministic on retry. Scans of many files already have enough splits
    and are left alone."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, df.columns[0])
    return df


def use_small_splits(spark: SparkSession) -> None:
    """Let each task of the session read at most ``SPLIT_BYTES`` of a file, so that the lines it groups fit
    its memory however large the table is. Only Spark's own default is replaced."""
    if spark.conf.get(SPLIT_SETTING) == DEFAULT_SPLIT:
        spark.conf.set(SPLIT_SETTING, str(SPLIT_BYTES))


def use_enough_partitions(df: DataFrame) -> None:
    """Let shuffles of the session begin with at least twice as many partitions as ``df`` has, so that the
    lines one task groups do not grow with the table. Adaptive execution merges those that turn out small."""
    conf, wanted = df.sparkSession.conf, 2 * df.rdd.getNumPartitions()
    if wanted > int(conf.get(SHUFFLE_SETTING, None) or conf.get("spark.sql.shuffle.partitions")):
        conf.set(SHUFFLE_SETTING, str(wanted))


def stored_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of lines, read and later shuffled in parts of bounded size."""
    use_small_splits(spark)
    lines = read_table(spark, folder, name)
    use_enough_partitions(lines)
    return spread(lines)


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed raw invoice lines: ``line_id``, ``load_date`` and eight texts."""
    return stored_lines(spark, folder, "invoice_lines")


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of the daily CSV files."""
    return stored_lines(spark, folder, "csv_lines")


def schema_spec(spark: SparkSession, folder: str) -> DataFrame:
    """The declared warehouse schema, one row per column."""
    return read_table(spark, folder, "schema_spec")
