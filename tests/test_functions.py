"""Column expressions: label cleaning, number parsing and postcode parts."""

from pyspark.sql import functions as F

from arealink.functions.text import split_csv_line
from arealink.sources.csv import relative_path
from arealink.functions import clean_label, parse_count, postcode_area, postcode_sector, table_code, to_number, unite


def _col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_label_rules(spark):
    got = _col(spark, ["Geography Code", "% aged 65+", "16 to 24", "All people", "camelCaseLabel",
                       "  Àccénted  Ñame ", "#rooms", "Iaith: gallu â’r iaith", None], clean_label)
    assert got == ["geography_code", "percent_aged_65", "x16_to_24", "all_people", "camel_case_label",
                   "accented_name", "number_rooms", "iaith_gallu_a_r_iaith", None]


def test_parse_count(spark):
    got = _col(spark, ["1,200", "-", "-5", "NA", "1d", "", " 283 ", "..", "*", "c", "1e3", "4.5"], parse_count)
    assert got == [1200.0, 0.0, -5.0, None, None, None, 283.0, None, None, None, 1000.0, 4.5]


def test_to_number(spark):
    assert _col(spark, ["50.1", " -6.2 ", "0.0000", "abc", "Inf", "NaN", "0x10"], to_number) == [
        50.1, -6.2, 0.0, None, None, None, None]


def test_table_code_and_postcode_parts(spark):
    assert _col(spark, ["KS101EW.csv", "notes.csv", "QS901EW_0000.csv"], table_code) == ["KS101", None, "QS901"]
    assert _col(spark, ["EX1 1AA", "SW1A1AA"], postcode_sector) == ["EX1 1", "SW1A1"]
    assert _col(spark, ["EX1 1AA", "SW1A1AA", "1AB"], postcode_area) == ["EX", "SW", None]


def test_unite_writes_missing_as_na(spark):
    df = spark.createDataFrame([("25-34", "male"), (None, None), ("65+", None)], "a string, g string")
    assert [r[0] for r in df.select(unite(F.col("a"), F.col("g"))).collect()] == ["25-34_male", "NA_NA", "65+_NA"]


def test_labels_fold_welsh_letters_and_lose_tabs(spark):
    assert _col(spark, ["Ẁyr ỳ", "\tDŵr\t"], clean_label) == ["wyr_y", "dwr"]
    assert _col(spark, ["\t12 ", "\xa01,200\r"], parse_count) == [12.0, 1200.0]
    assert _col(spark, ["\t12"], to_number) == [12.0]


def test_csv_lines_split_in_one_pass(spark):
    lines = [',a,"b,c",', '"x ""y, z""",2', "", 'stray"quote,b', None]
    assert _col(spark, lines, split_csv_line) == [["", "a", '"b,c"', ""], ['"x ""y, z"""', "2"], [""], ['stray"quote', "b"], None]
    assert len(_col(spark, [",".join(['"1,000"'] * 20_000)], split_csv_line)[0]) == 20_000


def test_paths_are_relative_on_any_file_system(spark):
    files = ["hdfs://host:8020/landing/census/2011/a.csv", "file:///landing/census/2011/a.csv", "s3a://landing/census/2011/a.csv"]
    assert _col(spark, files[:2], lambda c: relative_path(c, "/landing/census")) == ["2011/a.csv"] * 2
    assert _col(spark, files[2:], lambda c: relative_path(c, "/census")) == ["2011/a.csv"]
