"""Explicit schemas and readers for the input tables.

Every table is read with a declared schema so that a file with a drifting
layout fails at the scan rather than deep inside a job, and so that Spark can
prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from arealink.sources.census_files import LINES_SCHEMA

POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
POLYGONS = ArrayType(ArrayType(ArrayType(POINT)))


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "census_lines": LINES_SCHEMA,
    "variable_dictionary": _s(
        ("filename", StringType()), ("scot_name", StringType()), ("eng_wa_name", StringType()),
        ("name", StringType()), ("include", BooleanType())),
    "postcode_directory": _s(
        ("pcd7", StringType()), ("pcd8", StringType()), ("pcds", StringType()),
        ("dointr", IntegerType()), ("doterm", IntegerType()), ("usertype", IntegerType()),
        ("oa11cd", StringType()), ("lsoa11cd", StringType()), ("msoa11cd", StringType()),
        ("ladcd", StringType()), ("lsoa11nm", StringType()), ("msoa11nm", StringType()),
        ("ladnm", StringType()), ("ladnmw", StringType())),
    "postcode_points": _s(
        ("postcode", StringType()), ("quality", IntegerType()), ("easting", LongType()),
        ("northing", LongType()), ("country_code", StringType()), ("district_code", StringType()),
        ("ward_code", StringType())),
    "area_shapes": _s(
        ("geo_code", StringType()), ("geo_label", StringType()), ("layer", StringType()),
        ("crs", IntegerType()), ("geometry", POLYGONS)),
    "outline_shapes": _s(
        ("shape_id", LongType()), ("layer", StringType()), ("name", StringType()),
        ("code", StringType()), ("crs", IntegerType()), ("geometry", POLYGONS)),
    "view_catalogue": _s(
        ("view_id", StringType()), ("view_name", StringType()), ("website_url", StringType()),
        ("account_id", StringType()), ("account_name", StringType())),
    "traffic_sessions": _s(
        ("row_id", LongType()), ("view_id", StringType()), ("ts", TimestampType()),
        ("loaded_at", TimestampType()), ("country", StringType()), ("city", StringType()),
        ("latitude", StringType()), ("longitude", StringType()), ("age_bracket", StringType()),
        ("gender", StringType()), ("sessions", LongType())),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variable dictionary with its input order in ``_order``."""
    df = read_table(spark, data_dir, "variable_dictionary")
    return df.select(
        "filename", "scot_name", "eng_wa_name", "name", "include",
        F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_order"),
    )
