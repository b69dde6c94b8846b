"""Landing CSV files: parse each file body by its own header.

A landing file is one trending day's rows as CSV text. Files differ: LF
or CRLF line ends, optional quoting of every field, extra columns, other
column orders. Each file is parsed independently with Spark SQL string
functions (no Python workers): the body splits into records outside of
quotes, each record into fields, and every expected column is looked up
by its trimmed header name. Work is spread one file per row, so it scales
with the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.typing import parse_counter, parse_instant, parse_trending_date
from trendlens.sources.snapshots import FEED_COLUMNS

# Schema of the landing-file table: one row per file.
FEED_FILES_DDL = "file_name string, landed_at timestamp, body string"

# A quoted field: quotes around text in which a quote is written twice.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# Text up to a comma or a line break (LF or CRLF; a CR alone belongs to the text). Quotes inside it are plain text.
_BARE = r"(?:[^,\r\n]|\r(?!\n))*+"
_FIELD = r"(?:" + _QUOTED + _BARE + r"|" + _BARE + r")"
# A record that is not empty: fields and commas up to a line break.
RECORD_PATTERN = r"(?!\r?\n)(?=[\s\S])" + _FIELD + r"(?:," + _FIELD + r")*+"
# A field, always read with the comma in front of it (the record gets one prepended).
FIELD_PATTERN = r",(" + _QUOTED + r"|[^,]*+)"
# The header record and the line break after it.
HEADER_BREAK_PATTERN = r"^" + _FIELD + r"(?:," + _FIELD + r")*+(\r?\n)"

# Columns the typed landing feed carries, in output order.
INGEST_COLUMNS = [
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "description",
]


def read_feed_files_table(spark: SparkSession, path: str) -> DataFrame:
    """The landing-file table (Parquet) read with its explicit schema."""
    return spark.read.schema(FEED_FILES_DDL).parquet(path)


def read_landing_csv_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Raw CSV files on storage as (file_name, landed_at, body) rows, one per file."""
    return spark.read.text(path_glob, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def _unquote(field: Column) -> Column:
    """Field text as written: outer quotes removed, doubled quotes undone; empty is null."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    text = F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(text != "", text)


def record_fields(record: Column) -> Column:
    """The raw fields of one record, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def split_records(body: Column) -> Column:
    """The records of a body: line breaks inside quotes stay in their record."""
    return F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 0)


def _header(records: Column) -> Column:
    first = F.coalesce(F.try_element_at(records, F.lit(1)), F.lit(""))
    return F.transform(record_fields(first), lambda f: F.trim(F.coalesce(_unquote(f), F.lit(""))))


def parse_landing_files(files: DataFrame) -> DataFrame:
    """One row per data record: file_name and the 16 feed columns as text (missing are null)."""
    parsed = files.select(
        "file_name",
        split_records(F.col("body")).alias("records"),
    ).select("file_name", "records", _header(F.col("records")).alias("header"))
    rows = parsed.select(
        "file_name",
        "header",
        F.explode(F.slice(F.col("records"), 2, F.greatest(F.size("records") - 1, F.lit(0)))).alias("record"),
    ).select("file_name", "header", F.transform(record_fields(F.col("record")), _unquote).alias("fields"))
    cols = [F.col("file_name")]
    for name in FEED_COLUMNS:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        cols.append(F.when(pos > 0, F.try_element_at(F.col("fields"), pos)).alias(name))
    return rows.select(cols)


def ingest_feed_csv(files: DataFrame) -> DataFrame:
    """Typed feed rows from landing files, columns found by header name."""
    raw = parse_landing_files(files)
    typed = {
        "trending_date": parse_trending_date("trending_date"),
        "publish_time": parse_instant("publish_time"),
        "views": parse_counter("views"),
        "likes": parse_counter("likes"),
        "dislikes": parse_counter("dislikes"),
        "comment_count": parse_counter("comment_count"),
    }
    return raw.select(
        F.col("file_name"), *[typed.get(c, F.col(c)).alias(c) for c in INGEST_COLUMNS]
    )


def csv_landing_file_audit(files: DataFrame) -> DataFrame:
    """Per file: header size, record count, missing and extra columns, CRLF header, ragged records."""
    expected = F.array(*[F.lit(c) for c in FEED_COLUMNS])
    parsed = files.select(
        "file_name",
        "body",
        split_records(F.col("body")).alias("records"),
    ).select("file_name", "body", "records", _header(F.col("records")).alias("header"))
    data = F.slice(F.col("records"), 2, F.greatest(F.size("records") - 1, F.lit(0)))
    header_n = F.size("header")
    return parsed.select(
        "file_name",
        F.when(F.size("records") > 0, header_n).otherwise(F.lit(0)).cast("int").alias("header_columns"),
        F.greatest(F.size("records") - 1, F.lit(0)).cast("long").alias("data_records"),
        F.sort_array(F.array_except(expected, F.col("header"))).alias("missing_columns"),
        F.sort_array(F.array_except(F.col("header"), expected)).alias("extra_columns"),
        (F.regexp_extract(F.col("body"), HEADER_BREAK_PATTERN, 1) == "\r\n").alias("crlf"),
        F.size(F.filter(data, lambda r: F.size(record_fields(r)) != header_n)).cast("long").alias("ragged_records"),
    )


def files_ready_for_ingest(files: DataFrame) -> DataFrame:
    """Files whose header names every expected column; the rest are held back."""
    audit = csv_landing_file_audit(files).where(F.size("missing_columns") == 0).select("file_name")
    return files.join(audit, "file_name", "left_semi")


def held_back_files(files: DataFrame) -> DataFrame:
    """Files missing an expected column, with the audit row explaining why."""
    return csv_landing_file_audit(files).where(F.size("missing_columns") > 0)


def read_snapshots_csv(spark: SparkSession, path: str, escape: str = '"', **options) -> DataFrame:
    """A headered snapshot CSV whose quoted fields may span lines, every value kept as text.

    Header names are stripped of surrounding white space (a CRLF file can
    leave a carriage return on the last name). Quotes inside quoted fields
    are doubled by default; pass escape='\\\\' for backslash-escaped files.
    """
    settings = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, **options}
    df = spark.read.csv(path, header=True, multiLine=True, escape=escape, inferSchema=False, **settings)
    return df.toDF(*[c.strip() for c in df.columns])
