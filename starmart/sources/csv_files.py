"""Daily CSV files delivered as physical lines, parsed into text records.

A file arrives as rows of ``(line_id, file_name, line_no, load_date, raw)``;
line 1 is the header. Records are rebuilt with Spark expressions only:

* a line starts a new record unless the lines before it in its file leave a quoted
  field open. That is followed in blocks of lines, so one very large file is still
  spread over many tasks;
* the lines of each record are joined with newlines and the record is split
  into fields by a regular expression that honours quoting, commas inside
  quotes and doubled quotes;
* a field that is empty or equals a missing-value token is null. A record with
  fewer than eight fields gets nulls for the missing ones; a file with any
  record of more than eight fields is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.errors import MissingInputError
from starmart.functions.text import NA_TOKENS, SOURCE_COLUMNS
from starmart.operators.sequence import carried_state, running_minimum
from starmart.session import reliable_checkpoint

CHARSET = "ISO-8859-1"
#: Names of character sets that Spark doesn't know.
CHARSETS = {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "utf8": "UTF-8"}
FIELDS = len(SOURCE_COLUMNS)
BLOCK_LINES = 1 << 16

# One field of a record that has been prefixed with a comma: a comma, then
# either a quoted field (doubled quotes inside) or an unquoted run.
_FIELD = r',("[^"]*(?:""[^"]*)*"|[^,]*)'
# Whole fields with their commas, then a quoted field without its end.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_OPEN = rf'^(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+{_QUOTED}\z'


def ends_inside_quotes(text: Column) -> Column:
    """Whether a line that begins a record, or a field, ends within a quoted field. Only a quote
    that begins a field opens one; any other, as in ``LAMP 7" TALL``, is an ordinary character."""
    return text.rlike(_OPEN)


def record_lines(lines: DataFrame, charset: str = CHARSET, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Data lines tagged with ``record``, the number of the line that begins the record they
    belong to. Empty lines outside quotes and the header belong to no record.

    The lines are stored between the two passes, so that they are decoded once."""
    text = F.decode(F.col("raw"), charset).alias("text")
    decoded = lines.select("line_id", "file_name", "line_no", "load_date", text)
    block = F.floor(F.col("line_no") / F.lit(block_lines))
    after_inside = ends_inside_quotes(F.concat(F.lit('"'), F.col("text")))
    tagged = carried_state(decoded, ["file_name"], "line_no", ends_inside_quotes(F.col("text")), after_inside, block, "continues")
    starts = ~F.col("continues") & (F.col("line_no") > 1) & (F.col("text") != "")
    kept = tagged.withColumn("start", F.when(starts, -F.col("line_no"))).where(F.col("continues") | starts)
    numbered = running_minimum(reliable_checkpoint(kept), ["file_name"], ["line_no"], "start", block)
    return numbered.where("start_minimum is not null").withColumn("record", -F.col("start_minimum")).drop("start", "start_minimum")


def _known(value: Column) -> Column:
    """A field's text, or null for a missing-value token."""
    return F.when(~value.isin(*NA_TOKENS), value)


def split_fields(record_text: Column) -> Column:
    """All fields of one CSV record as an array of texts, unquoted, with
    missing-value tokens as null."""
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), record_text), F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return _known(F.when(quoted, inner).otherwise(f))

    return F.transform(raw_fields, unquote)


def parsed_records(lines: DataFrame, charset: str = CHARSET, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every data record of every file, none rejected: ``line_id`` of its first
    line, ``file_name``, ``load_date``, ``fields`` (array) and ``n_fields``."""
    tagged = record_lines(lines, charset, block_lines)
    grouped = tagged.groupBy("file_name", "record").agg(
        F.min("line_id").alias("line_id"),
        F.first("load_date").alias("load_date"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda x: x["text"]),
            "\n",
        ).alias("text"),
    )
    return grouped.select(
        "line_id", "file_name", "load_date", split_fields(F.col("text")).alias("fields"),
    ).withColumn("n_fields", F.size("fields"))


def file_list(lines: DataFrame) -> DataFrame:
    """One row per delivered file with its load date."""
    return lines.groupBy("file_name").agg(F.min("load_date").alias("load_date"))


def shape_report(lines: DataFrame, charset: str = CHARSET) -> DataFrame:
    """Per file: records, short and long records, null fields and whether the
    file is rejected. Header-only files appear with zeros."""
    records = parsed_records(lines, charset)
    nulls = F.size(F.filter("fields", lambda f: f.isNull()))
    per_file = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("n_fields") < FIELDS).alias("short_records"),
        F.count_if(F.col("n_fields") > FIELDS).alias("long_records"),
        F.sum(nulls).cast("long").alias("null_fields"),
    )
    out = file_list(lines).join(per_file, "file_name", "left")
    zero = F.lit(0).cast("long")
    out = out.withColumns({c: F.coalesce(F.col(c), zero)
                           for c in ("records", "short_records", "long_records", "null_fields")})
    return out.select(
        "file_name", "load_date", "records", "short_records", "long_records", "null_fields",
        (F.col("long_records") > 0).alias("rejected"),
    )


def rejected_files(lines: DataFrame, charset: str = CHARSET) -> DataFrame:
    """Files rejected whole, with the reason."""
    return rejections(parsed_records(lines, charset))


def rejections(records: DataFrame) -> DataFrame:
    """The files of parsed records that have an over-long one, with the reason."""
    per_file = records.groupBy("file_name").agg(
        F.min("load_date").alias("load_date"),
        F.count_if(F.col("n_fields") > FIELDS).alias("long_records"),
        F.max("n_fields").alias("max_fields"),
    )
    bad = per_file.where(F.col("long_records") > 0)
    return bad.select(
        "file_name", "load_date",
        F.format_string("%d record(s) with more than %d fields (up to %d)",
                        F.col("long_records"), F.lit(FIELDS), F.col("max_fields")).alias("reason"),
    )


def empty_files(lines: DataFrame, charset: str = CHARSET) -> DataFrame:
    """Files holding a header but no data record; each would abort its run."""
    with_records = parsed_records(lines, charset).select("file_name").distinct()
    return file_list(lines).join(with_records, "file_name", "left_anti").select("file_name", "load_date")


def _accepted(records: DataFrame) -> DataFrame:
    """The fields as columns, without the files that have an over-long record."""
    bad = records.where(F.col("n_fields") > FIELDS).select("file_name").distinct()
    accepted = records.join(bad, "file_name", "left_anti")
    return accepted.select(
        "line_id", "file_name", "load_date",
        *[F.get(F.col("fields"), i).alias(c) for i, c in enumerate(SOURCE_COLUMNS)],
    )


def csv_records(lines: DataFrame, charset: str = CHARSET) -> DataFrame:
    """Text records of every accepted file, under the invoice line column names."""
    return _accepted(parsed_records(lines, charset))


def folder_records(spark: SparkSession, path: str, charset: str = CHARSET, load_date: Column | None = None) -> DataFrame:
    """Every data record of the CSV files under ``path``, none rejected, like :func:`parsed_records`.

    Spark's CSV reader parses each file in one task, since quoted fields may span
    lines. ``load_date`` may use ``file_name``; by default it is the year, month and day
    (eight digits) in that name. ``line_id`` is unique and grows by one within a file; it is
    numbered anew in each call, so land the records before adding further files.

    Fails if the folder is missing, and while reading if a file has bytes that ``charset``
    cannot decode, or the replacement character that stands for such bytes."""
    schema = ", ".join(f"`{c}` string" for c in (*SOURCE_COLUMNS, "_malformed"))
    if load_date is None:
        load_date = F.try_to_timestamp(F.regexp_extract("file_name", r"\d{8}", 0), F.lit("yyyyMMdd")).cast("date")
    fields = F.when(F.col("_malformed").isNull(), F.array(*[_known(F.col(c)) for c in SOURCE_COLUMNS]))
    reader = (
        spark.read.schema(schema).option("header", True).option("multiLine", True)
        .option("encoding", CHARSETS.get(charset.lower(), charset)).option("escape", '"').option("columnNameOfCorruptRecord", "_malformed"))
    try:
        rows = reader.csv(path)
    except AnalysisException as exc:
        raise MissingInputError(f"no folder of CSV files at {path}") from exc
    records = rows.select(
        F.monotonically_increasing_id().alias("line_id"), F.col("_metadata.file_name").alias("file_name"),
        fields.otherwise(split_fields(F.col("_malformed"))).alias("fields"))
    damaged = F.exists("fields", lambda f: F.coalesce(f.contains("\ufffd"), F.lit(False)))
    failure = F.raise_error(F.concat(F.lit(f"bytes that are not {charset} in "), F.col("file_name")))
    checked = F.when(damaged, failure.cast("array<string>")).otherwise(F.col("fields"))
    return records.withColumns({"load_date": load_date, "fields": checked}).withColumn("n_fields", F.size("fields"))


def read_folder(spark: SparkSession, path: str, charset: str = CHARSET, load_date: Column | None = None) -> DataFrame:
    """Text records of the accepted CSV files under ``path``, like :func:`csv_records`."""
    return _accepted(folder_records(spark, path, charset, load_date))
