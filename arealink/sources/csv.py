"""CSV sources and sinks.

* ``read_line_table`` turns a folder of raw CSV files (any headers, nested
  folders, a file-name pattern) into the ``(path, line_no, line)`` table the
  census jobs parse.  Line numbers are exact without gathering a file into
  one task: each split of a file counts its lines, the counts of a file's
  splits become offsets (one small row per split), and each line's number is
  its split's offset plus its position in the split.
* ``read_headed_csv`` reads a CSV with a declared schema, trimming cells and
  treating empty and ``NA`` as missing.
* ``read_headerless_points`` stacks headerless point files whose columns 1, 3
  and 4 are the key, x and y.
* ``export_csv`` writes a CSV with a header and ``NA`` for nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def relative_path(file: Column, base: str) -> Column:
    """A file's path below the folder ``base``, whatever file system and host its address names."""
    path = F.regexp_replace(file, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.regexp_replace(path, r"^\Q" + base + r"\E/", "")


def read_line_table(spark: SparkSession, folder: str, pattern: str = "*.csv",
                    root: str | None = None) -> DataFrame:
    """Raw lines of every file under ``folder`` matching ``pattern``: (path, line_no, line).

    ``path`` is relative to ``root`` (default ``folder``); ``line_no`` counts
    from 0, the header.  Trailing carriage returns are kept, as in the files; a
    leading UTF-8 byte-order mark is dropped by the text reader.
    """
    top = spark._jvm.org.apache.hadoop.fs.Path(root or folder)
    base = top.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(top).toUri().getPath().rstrip("/")
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
           .option("lineSep", "\n").text(folder))
    tagged = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    ).persist()
    blocks = tagged.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    numbered = tagged.join(offsets, ["_file", "_block"]).select(
        relative_path(F.col("_file"), base).alias("path"),
        (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("int").alias("line_no"),
        "line",
    )
    return numbered


def read_headed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A headed CSV with declared columns; white space at the ends of cells goes, empty and NA are missing."""
    as_text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = spark.read.schema(as_text).csv(path, header=True, escape='"', multiLine=False)
    cols = []
    for f in schema.fields:
        t = F.regexp_replace(F.col(f.name), r"^\s+|\s+$", "")
        cell = F.when((t == "") | (t == "NA"), F.lit(None)).otherwise(t)
        cols.append(cell.try_cast(f.dataType).alias(f.name) if f.dataType != StringType() else cell.alias(f.name))
    return raw.select(*cols)


def read_headerless_points(spark: SparkSession, path: str, key: str = "postcode") -> DataFrame:
    """Headerless point files: column 1 is the key, columns 3 and 4 are x and y."""
    raw = spark.read.option("recursiveFileLookup", "true").csv(path, header=False)
    return raw.select(
        F.trim(F.col("_c0")).alias(key),
        F.trim(F.col("_c2")).try_cast("double").alias("x"),
        F.trim(F.col("_c3")).try_cast("double").alias("y"),
    )


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; nulls written NA."""
    df.write.mode("overwrite").csv(path, header=True, nullValue="NA", emptyValue="", escape='"')
