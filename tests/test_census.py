"""Census jobs on small hand-made files (all values made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from arealink.plans import census as C
from arealink.sources.census_files import census_files

DICT = [
    ("KS101", "All people", "Residents: All; measures: Value", "Variable: All usual residents", True),
    ("KS101", "Males", "SEX: MALES; MEASURES: VALUE", "Sex: Males", True),
    ("KS101", "Density", "Density (per hectare)", "Density", False),
    ("KS101", "Other", "Other", "Other", None),
]
DICT_SCHEMA = "filename string, scot_name string, eng_wa_name string, name string, include boolean"

EW = [
    "﻿date,geography,geography code,Rural Urban,Residents: All; measures: Value,Sex: Males; Measures: Value,Density (per hectare)\r",
    '2011,"Zone, A",E01000001,Total,"1,200",600,..\r',
    "2011,Zone B,E01000002,Total, 80 ,40,*\r",
    "",
]
SC = [
    ",All people,Males",
    "S00000001,10,5",
    "S00000002,-,-",
    "S00000003,5,2",
    "S00000004,x,1",
    "S00000099,7,7",
]
DIRECTORY = [
    ("S00000001", "S01000001"), ("S00000002", "S01000001"),
    ("S00000003", "S01000002"), ("S00000004", "S01000002"),
    ("E00000001", "E01000001"), (None, None),
]


def _lines(spark, files):
    rows = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def _dictionary(spark, rows=DICT):
    return spark.createDataFrame(rows, DICT_SCHEMA)


def _directory(spark):
    return spark.createDataFrame(DIRECTORY, "oa11cd string, lsoa11cd string")


FILES = {
    "2011/england_wales/KS101EW_0000.csv": EW,
    "2011/scotland/KS/KS101SC_0000.csv": SC,
    "2011/england_wales/notes_0000.csv": ["Notes", "some text"],
    "2021/ts001/0000/census2021-ts001-oa.csv": ["date,geography,geography code,A"],
}


def test_file_inventory(spark):
    inv = {r["path"]: r for r in census_files(_lines(spark, FILES)).collect()}
    ew = inv["2011/england_wales/KS101EW_0000.csv"]
    assert (ew["table_code"], ew["level"], ew["header_fields"], ew["data_lines"]) == ("KS101", None, 7, 2)
    assert inv["2011/england_wales/notes_0000.csv"]["table_code"] is None
    t21 = inv["2021/ts001/0000/census2021-ts001-oa.csv"]
    assert (t21["table_code"], t21["level"], t21["data_lines"]) == ("TS001", "oa", 0)


def test_dictionary_keeps_included_and_cleans(spark):
    d = C.census_dictionary(_dictionary(spark)).orderBy("_order").collect()
    assert [(r["eng_wa_name"], r["name"]) for r in d] == [
        ("residents_all_measures_value", "variable_all_usual_residents"),
        ("sex_males_measures_value", "sex_males"),
    ]


def test_dictionary_rejects_ambiguous_names(spark):
    rows = DICT + [("KS101", "Females", "Sex: Females", "Sex: Males", True)]
    with pytest.raises(C.CensusCheckError, match="sex_males"):
        C.census_dictionary(_dictionary(spark, rows))


def test_header_map_matches_each_layout(spark):
    d = C.census_dictionary(_dictionary(spark))
    hm = {(r["path"], r["position"]): r for r in C.header_map(_lines(spark, FILES), d).collect()}
    assert hm[("2011/scotland/KS/KS101SC_0000.csv", 1)]["clean_label"] == "geography_code"
    assert hm[("2011/scotland/KS/KS101SC_0000.csv", 2)]["name"] == "variable_all_usual_residents"
    assert hm[("2011/england_wales/KS101EW_0000.csv", 6)]["name"] == "sex_males"
    assert hm[("2011/england_wales/KS101EW_0000.csv", 7)]["name"] is None


def test_long_facts_parse_cells(spark):
    d = C.census_dictionary(_dictionary(spark))
    rows = C.long_facts(_lines(spark, FILES), d).where(F.col("path").contains("england")).collect()
    got = sorted((r["geo_id"], r["name"], r["value"]) for r in rows)
    assert got == [("E01000001", "sex_males", 600.0), ("E01000001", "variable_all_usual_residents", 1200.0),
                   ("E01000002", "sex_males", 40.0), ("E01000002", "variable_all_usual_residents", 80.0)]


def test_scottish_rollup_is_strict_and_gate_names_variable(spark):
    d = C.census_dictionary(_dictionary(spark))
    merged = C.merged_facts_2011(_lines(spark, FILES), d, _directory(spark))
    got = {(r["geo_id"], r["name"]): r["value"] for r in merged.collect()}
    assert got[("S01000001", "variable_all_usual_residents")] == 10.0
    assert got[("S01000002", "variable_all_usual_residents")] is None
    assert got[("S01000002", "sex_males")] == 3.0
    assert not any(k[0] == "S00000099" for k in got)
    report = {r["name"]: r["missing"] for r in C.null_report(merged).collect()}
    assert report == {"variable_all_usual_residents": 1, "sex_males": 0}
    with pytest.raises(C.CensusCheckError, match="variable_all_usual_residents"):
        C.harmonize_census(_lines(spark, FILES), _dictionary(spark), _directory(spark))


def test_duplicate_rows_fail_the_merge(spark, scratch):
    files = dict(FILES)
    files["2011/england_wales/KS101EW_0000.csv"] = EW[:3] + [EW[2]]
    files["2011/scotland/KS/KS101SC_0000.csv"] = SC[:4]
    d = C.census_dictionary(_dictionary(spark))
    merged = C.merged_facts_2011(_lines(spark, files), d, _directory(spark))
    dups = C.duplicate_audit(merged).collect()
    assert sorted((r["geo_id"], r["n"]) for r in dups) == [("E01000002", 2), ("E01000002", 2)]
    with pytest.raises(C.CensusCheckError, match="repeated"):
        C.harmonize(merged, C.variable_order(d))


def test_clean_harmonize_writes_wide_table_in_dictionary_order(spark, scratch):
    files = dict(FILES)
    files["2011/scotland/KS/KS101SC_0000.csv"] = SC[:4]
    out = C.harmonize_census(_lines(spark, files), _dictionary(spark), _directory(spark), f"{scratch}/wide")
    assert out.count() == 8
    wide = spark.read.parquet(f"{scratch}/wide")
    assert wide.columns == ["geo_id", "variable_all_usual_residents", "sex_males"]
    rolled = C.census_rollup(out, spark.createDataFrame(
        [("E01000001", "E02000001"), ("E01000002", "E02000001"), ("S01000001", "S02000001")],
        "lsoa11cd string, msoa11cd string"), "msoa")
    got = {(r["geo_id"], r["name"]): r["value"] for r in rolled.collect()}
    assert got[("E02000001", "variable_all_usual_residents")] == 1280.0
    assert got[("S02000001", "sex_males")] == 5.0


def test_apportion_conserves_matched_totals(spark):
    facts = spark.createDataFrame([("A", "n", 100.0), ("B", "n", 40.0), ("C", "n", 7.0)], "geo_id string, name string, value double")
    xw = spark.createDataFrame([("A", "P", 0.25), ("A", "Q", 0.75), ("B", "Q", 1.0)], "geo_id string, t string, area_pct double")
    got = {r["t"]: r["value"] for r in C.apportion(facts, xw, ["t"]).collect()}
    assert got == {"P": 25.0, "Q": 115.0}


def test_hierarchy_jobs_match_sql(spark, sf001):
    from tests.conftest import duckdb_rows, normalise
    from arealink.sources.tables import read_table
    d = read_table(spark, sf001, "postcode_directory")
    for df, sql in ((C.area_hierarchy(d), C.DISTINCT_AREA_HIERARCHY_SQL),
                    (C.hierarchy_conflicts(d), C.HIERARCHY_CONFLICTS_SQL)):
        assert normalise(df.collect()) == normalise(duckdb_rows(sql, sf001, ["postcode_directory"]))


def test_failures_name_every_variable(spark):
    """Made up: 250 variables, all missing for one area, then all repeated."""
    names = [f"Variable {i}" for i in range(250)]
    facts = spark.createDataFrame([("E1", n, 1.0) for n in names] + [("E2", n, None) for n in names], "geo_id string, name string, value double")
    with pytest.raises(C.CensusCheckError) as failure:
        C.check_facts(facts)
    assert all(f"{n} (1 areas)" in str(failure.value) for n in names)
    with pytest.raises(C.CensusCheckError) as failure:
        C.check_facts(facts.union(facts))
    assert all(n in str(failure.value) for n in names)


def test_dictionary_copies_and_suffixes(spark):
    rows = [("KS1", None, "Males ", "Men out", False), ("KS1", None, "MALES", "Men", True), ("KS1", None, "MALES", "Men", True)]
    got = C.census_dictionary(spark.createDataFrame(rows, DICT_SCHEMA).coalesce(1)).collect()
    assert [(r["eng_wa_name"], r["name"]) for r in got] == [("males_2", "men")]


def test_2021_output_areas_roll_up_and_compare_with_2011(spark, scratch):
    """Two files of made-up output areas; the coarser level and unknown areas stay out."""
    header = "date,geography,geography code,Sex: Male,Sex: Female"
    files = {
        "2021/ts008/1/census2021-ts008-oa.csv": [header, "2021,E00000001,E00000001,5,6", "2021,E00000002,E00000002,7,8", "2021,E00000003,E00000003,1,2", "2021,E00000099,E00000099,50,50"],
        "2021/ts008/1/census2021-ts008-lsoa.csv": [header, "2021,E01000001,E01000001,900,900"],
    }
    dictionary = _dictionary(spark, [("TS008", None, "Sex: Male", "Males", True), ("TS008", None, "Sex: Female", "Females", True)])
    directory = spark.createDataFrame([("E00000001", "E01000001"), ("E00000002", "E01000001"), ("E00000001", "E01000001"), ("E00000003", "E01000002")], "oa11cd string, lsoa11cd string")
    facts = C.harmonize_census_2021(_lines(spark, files), dictionary, directory, f"{scratch}/wide")
    want = {("E01000001", "males", 12.0), ("E01000001", "females", 14.0), ("E01000002", "males", 1.0), ("E01000002", "females", 2.0)}
    assert {tuple(r) for r in facts.collect()} == want
    assert spark.read.parquet(f"{scratch}/wide").columns == ["geo_id", "males", "females"]
    earlier = spark.createDataFrame([("E01000001", "males", 10.0), ("E01000009", "males", 1.0), ("E01000001", "other", 1.0)], "geo_id string, name string, value double")
    assert [tuple(r) for r in C.census_change(earlier, facts).collect()] == [("E01000001", "males", 10.0, 12.0, 2.0)]


def test_control_totals_show_what_each_step_loses(spark):
    """Made up: one Scottish output area, and one without a code, have no small area; catchments miss a part."""
    directory = spark.createDataFrame([("S1", "SA"), ("S2", "SA"), ("S3", None)], "oa11cd string, lsoa11cd string")
    sc, ew = "2011/scotland/KS/x.csv", "2011/england_wales/x.csv"
    facts = spark.createDataFrame([(sc, "S1", "n", 5.0), (sc, "S2", "n", 7.0), (sc, "S3", "n", 2.0), (sc, None, "n", 1.0), (sc, "S3", "m", None), (ew, "E1", "n", 10.0), (ew, "E1", "m", 4.0)],
                                  "path string, geo_id string, name string, value double")
    small = C.roll_up(facts.where("path like '%scotland%'"), C.child_parent_pairs(directory, "oa11cd", "lsoa11cd")).union(facts.where("geo_id = 'E1'").select("geo_id", "name", "value"))
    catchments = spark.createDataFrame([("n", 20.5)], "name string, value double")
    got = {r["name"]: tuple(r) for r in C.control_totals(facts, directory, small, catchments, 2011).collect()}
    assert got == {"n": (2011, "n", 25.0, 22.0, 20.5, 2, 3.0), "m": (2011, "m", 4.0, 4.0, 0.0, 1, 0.0)}
    later = {r["name"]: r["dropped_areas"] for r in C.control_totals(facts, directory, small, catchments, 2021).collect()}
    assert later == {"n": 3, "m": 2}
