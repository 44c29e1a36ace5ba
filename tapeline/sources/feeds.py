"""Reading delivered feed files: one row per line, with path, line number and delivery time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.schema import FEED_LINES

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def root_path(spark: SparkSession, root: str) -> str:
    """``root`` as its own file system names it, without scheme and host."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(path).toUri().getPath().rstrip("/")


def instant_to_ntz(ts: Column) -> Column:
    """A TIMESTAMP instant as its UTC wall-clock TIMESTAMP_NTZ, independent of session zone."""
    secs = (F.unix_micros(ts) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def _relative(uri: Column, prefix: str) -> Column:
    """The part of a file's URI below ``prefix``; a file elsewhere is an error."""
    encoded = F.replace(F.regexp_replace(uri, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B"))
    path = F.url_decode(encoded)
    outside = F.raise_error(F.concat(F.lit(f"not below {prefix}: "), uri)).cast("string")
    return F.when(path.startswith(prefix + "/"), F.substring(path, len(prefix) + 2, 1 << 30)).otherwise(outside)


def number_lines(raw: DataFrame, root: str) -> DataFrame:
    """Turn text-scan rows into feed lines with 1-based line numbers per file.

    ``raw`` must come straight from a text scan with columns ``line``,
    ``_uri``, ``_mtime``, ``_block`` (split start) and ``_row`` (a per-task
    increasing id), before any shuffle. A large file is read as several splits;
    lines are numbered within each split and offset by the line counts of the
    file's earlier splits, taken from a small per-split summary, so no file is
    ever gathered into one task.
    """
    splits = raw.groupBy("_uri", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_uri").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_uri", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = raw.join(offsets, ["_uri", "_block"])
    return numbered.select(
        _relative(F.col("_uri"), root_path(raw.sparkSession, root)).alias("file_path"),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
        F.col("line"),
        instant_to_ntz(F.col("_mtime")).alias("file_modified"),
    )


def text_scan_columns(df: DataFrame) -> DataFrame:
    """Columns ``number_lines`` needs, taken from a text scan's rows and file metadata."""
    return df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_uri"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )


def scan_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``, recursively, as feed lines.

    Only a line feed ends a line; a carriage return before it stays in the
    text, as do empty lines and lines of any length.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(root)
    )
    return number_lines(text_scan_columns(raw), root).select(FEED_LINES.fieldNames())
