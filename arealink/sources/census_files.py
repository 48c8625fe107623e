"""Raw census CSV files held as a table of lines.

Census extracts arrive as many small CSV files whose headers differ from file
to file, so one Spark CSV read would force every file under one header.  The
files are instead kept as ``(path, line_no, line)`` rows and parsed with
column expressions: one row per file describes its header, and data lines are
split and matched to the dictionary without ever gathering a file into one
task.

File names follow two patterns: ``census2021-<code>-<level>.csv`` for the
2021 layout, and names starting with a table code such as ``KS201EW_...``
otherwise.  Scottish files (under ``2011/scotland/``) leave the first header
cell blank; it holds the area code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from arealink.functions.text import clean_label, split_csv_line, table_code, unquote

LINES_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

SCOTLAND_PREFIX = "2011/scotland/"
GEOGRAPHY_CODE = "geography_code"
_CODE_2021 = r"^census2021-([^-/]+)-([^/]+)\.csv$"


def normalised_lines(lines: DataFrame) -> DataFrame:
    """Drop a byte-order mark from each header line and one trailing CR from every line."""
    line = F.col("line")
    line = F.when(F.col("line_no") == 0, F.regexp_replace(line, "^\ufeff", "")).otherwise(line)
    line = F.regexp_replace(line, "\r$", "")
    return lines.select("path", "line_no", line.alias("line"))


def file_name(path_col):
    return F.regexp_extract(path_col, r"([^/]*)$", 1)


def census_files(lines: DataFrame) -> DataFrame:
    """One row per file: table code, level, header fields and data line count.

    Columns: path, table_code, level, header_fields, data_lines, fields
    (``fields`` is the raw header split into its CSV fields).
    """
    norm = normalised_lines(lines)
    name = file_name(F.col("path"))
    code_2021 = F.regexp_extract(name, _CODE_2021, 1)
    level_2021 = F.regexp_extract(name, _CODE_2021, 2)
    is_2021 = name.rlike(_CODE_2021)
    headers = norm.where(F.col("line_no") == 0).select(
        "path",
        F.when(is_2021, F.upper(code_2021)).otherwise(table_code(name)).alias("table_code"),
        F.when(is_2021, level_2021).alias("level"),
        split_csv_line(F.col("line")).alias("fields"),
    )
    counts = (
        norm.where((F.col("line_no") > 0) & (F.col("line") != ""))
        .groupBy("path").agg(F.count(F.lit(1)).alias("data_lines"))
    )
    return (
        headers.join(counts, "path", "left")
        .select(
            "path", "table_code", "level",
            F.size("fields").cast("int").alias("header_fields"),
            F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
            "fields",
        )
    )


def header_labels(files: DataFrame) -> DataFrame:
    """One row per header field of every file with a table code.

    Columns: path, table_code, position (from 1), raw_label, clean_label.
    Repeated cleaned labels within a file get ``_2``, ``_3`` in position order.
    """
    fields = files.where(F.col("table_code").isNotNull()).select(
        "path", "table_code", F.posexplode("fields").alias("pos0", "raw")
    )
    raw_label = unquote(F.col("raw"))
    base = clean_label(raw_label)
    scottish_key = (
        F.col("path").startswith(SCOTLAND_PREFIX) & (F.col("pos0") == 0) & (base == "")
    )
    base = F.when(scottish_key, F.lit(GEOGRAPHY_CODE)).otherwise(base)
    labelled = fields.select(
        "path", "table_code", (F.col("pos0") + 1).cast("int").alias("position"),
        raw_label.alias("raw_label"), base.alias("_base"),
    )
    w = Window.partitionBy("path", "_base").orderBy("position")
    rn = F.row_number().over(w)
    return labelled.select(
        "path", "table_code", "position", "raw_label",
        F.when(rn > 1, F.concat("_base", F.lit("_"), rn.cast("string"))).otherwise(F.col("_base")).alias("clean_label"),
    )
