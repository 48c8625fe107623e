"""CSV sources and sinks on small files written by the tests (contents made up)."""

import os

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from arealink.sources.csv import export_csv, read_headed_csv, read_headerless_points, read_line_table


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_line_table_numbers_lines_across_splits(spark, scratch):
    files = {
        "2011/england_wales/KS101EW_0000.csv": "﻿date,geography code,A\r\n2011,E01,\"1,200\"\r\n2011,E02,5\r\n",
        "2011/scotland/KS/KS101SC_0000.csv": ",All people\nS00000001,-\n",
        "2021/ts001/0000/census2021-ts001-oa.csv": "date,geography,geography code,A\n"
        + "".join(f"2021,E{i:08d},E{i:08d},{i}\n" for i in range(3000)),
        "2011/england_wales/readme.txt": "not a csv\n",
    }
    for rel, text in files.items():
        _write(f"{scratch}/census/{rel}", text)
    prev = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_line_table(spark, f"{scratch}/census").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", prev)
    expected = []
    for rel, text in files.items():
        if rel.endswith(".csv"):
            lines = text.split("\n")[:-1]
            lines[0] = lines[0].lstrip("\ufeff")
            expected += [(rel, i, line) for i, line in enumerate(lines)]
    assert sorted((r["path"], r["line_no"], r["line"]) for r in got) == sorted(expected)


def test_headed_csv_trims_and_nulls(spark, scratch):
    _write(f"{scratch}/d.csv", "code,value\n A ,1.5\nB, NA \nC,\nD,x\n\tE\t,\tNA\t\n")
    schema = StructType([StructField("code", StringType()), StructField("value", DoubleType())])
    got = sorted(tuple(r) for r in read_headed_csv(spark, f"{scratch}/d.csv", schema).collect())
    assert got == [("A", 1.5), ("B", None), ("C", None), ("D", None), ("E", None)]


def test_headerless_points_take_columns_one_three_four(spark, scratch):
    _write(f"{scratch}/pts/a.csv", "AB1 0AA,10,394251,806376,S92\nAB1 0AB,10,394232,806470,S92\n")
    got = sorted(tuple(r) for r in read_headerless_points(spark, f"{scratch}/pts").collect())
    assert got == [("AB1 0AA", 394251.0, 806376.0), ("AB1 0AB", 394232.0, 806470.0)]


def test_csv_writes_na(spark, scratch):
    df = spark.createDataFrame([("a", None), ("b", 2)], "k string, v int")
    export_csv(df, f"{scratch}/c")
    text = "".join(open(os.path.join(f"{scratch}/c", f)).read() for f in sorted(os.listdir(f"{scratch}/c"))
                   if f.endswith(".csv"))
    assert "a,NA" in text and text.count("k,v") >= 1
