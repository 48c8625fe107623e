"""Census harmonisation: dictionary, header matching, long facts and the wide table.

The common form is *long facts*: one row per matched census cell
``(path, line_no, table_code, geo_id, name, value)``.  Every census job starts
from it: England/Wales tables are already per small area, Scottish tables are
per output area and are rolled up through the postcode directory, and the
merged rows are checked for duplicate and missing cells before the wide table
(one row per area, one column per variable, in dictionary order) is written.

Data flow and shuffles, for a large input:

* header parsing touches one row per file; the per-file match spec is small
  and is joined to the data lines (AQE broadcasts it from its measured size);
* data lines are split and only matched cells are generated, a narrow map;
* the Scottish roll-up is one aggregation with map-side partial sums;
* the merged rows are aggregated once per area and variable; the checks and
  the pivot read those cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arealink.functions.numbers import parse_count, strict_sum
from arealink.functions.text import clean_label, unquote
from arealink.session import written
from arealink.sources.census_files import (
    GEOGRAPHY_CODE,
    SCOTLAND_PREFIX,
    census_files,
    header_labels,
    normalised_lines,
    split_csv_line,
)

ENGLAND_WALES_PREFIX = "2011/england_wales/"
RESIDENTS = "variable_all_usual_residents"


class CensusCheckError(ValueError):
    """A census table failed a publishing check; the message names the offenders."""


# --------------------------------------------------------------------------- dictionary

def with_input_order(df: DataFrame) -> DataFrame:
    """Add ``_order`` (input order) unless the reader already supplied it."""
    if "_order" in df.columns:
        return df
    return df.withColumn("_order", F.monotonically_increasing_id())


def _suffix_repeats(col: str, scope: Sequence[str]) -> F.Column:
    w = Window.partitionBy(*scope, col).orderBy("_order")
    rn = F.row_number().over(w)
    return F.when(F.col(col).isNotNull() & (rn > 1), F.concat(F.col(col), F.lit("_"), rn.cast("string"))).otherwise(F.col(col))


def clean_dictionary(dictionary: DataFrame) -> DataFrame:
    """Included rows with all three labels cleaned, without validation.

    Exact copies of a row count once.  Source labels repeated within one table
    code get ``_2``, ``_3`` in input order, rows that are left out included, so
    they line up with file headers cleaned the same way.
    """
    columns = ["filename", "scot_name", "eng_wa_name", "name", "include"]
    d = with_input_order(dictionary).groupBy(*columns).agg(F.min("_order").alias("_order"))
    d = d.select(
        "filename", "include",
        clean_label(F.col("scot_name")).alias("scot_name"),
        clean_label(F.col("eng_wa_name")).alias("eng_wa_name"),
        clean_label(F.col("name")).alias("name"),
        "_order",
    )
    d = d.withColumn("scot_name", _suffix_repeats("scot_name", ["filename"]))
    d = d.withColumn("eng_wa_name", _suffix_repeats("eng_wa_name", ["filename"]))
    return d.where(F.col("include")).drop("include")


def census_dictionary(dictionary: DataFrame, check: bool = True) -> DataFrame:
    """Clean and validate the dictionary.

    Fails when two kept rows of one table code share a canonical name, or a
    non-null source label; such a dictionary would make cells ambiguous.
    Returns filename, scot_name, eng_wa_name, name and ``_order``.
    """
    d = written(clean_dictionary(dictionary), "dictionary")
    if check:
        problems = []
        for col in ("name", "eng_wa_name", "scot_name"):
            dup = (
                d.where(F.col(col).isNotNull()).groupBy("filename", col).count()
                .where("count > 1").collect()
            )
            problems += [f"{r['filename']}/{r[col]} ({col})" for r in dup]
        if problems:
            raise CensusCheckError("ambiguous dictionary rows: " + ", ".join(problems))
    return d


def variable_order(dictionary_clean: DataFrame) -> list[str]:
    """Canonical names in first-seen dictionary order (small; read on the driver)."""
    rows = dictionary_clean.groupBy("name").agg(F.min("_order").alias("o")).orderBy("o").collect()
    return [r["name"] for r in rows]


# --------------------------------------------------------------------------- headers

def header_map(lines: DataFrame, dictionary_clean: DataFrame) -> DataFrame:
    """Each header field of each coded file, its cleaned label and matched variable.

    Columns: path, table_code, position, raw_label, clean_label, name.
    Scottish files match on the Scottish label, all others on the
    England/Wales label, always within the file's table code.
    """
    labels = header_labels(census_files(lines))
    scot = dictionary_clean.where(F.col("scot_name").isNotNull()).select(
        "filename", F.lit(True).alias("_scot"), F.col("scot_name").alias("_label"), "name")
    ew = dictionary_clean.where(F.col("eng_wa_name").isNotNull()).select(
        "filename", F.lit(False).alias("_scot"), F.col("eng_wa_name").alias("_label"), "name")
    keyed = scot.unionByName(ew)
    lab = labels.withColumn("_is_scot", F.col("path").startswith(SCOTLAND_PREFIX))
    cond = [
        lab["table_code"] == keyed["filename"],
        lab["_is_scot"] == keyed["_scot"],
        lab["clean_label"] == keyed["_label"],
    ]
    return lab.join(keyed, cond, "left").select(
        "path", "table_code", "position", "raw_label", "clean_label", "name")


def dictionary_coverage(lines: DataFrame, dictionary_clean: DataFrame) -> DataFrame:
    """Per dictionary variable, the number of England/Wales and Scottish files supplying it."""
    hm = header_map(lines, dictionary_clean).where(F.col("name").isNotNull())
    found = hm.groupBy(F.col("table_code").alias("filename"), "name").agg(
        F.count_distinct(F.when(~F.col("path").startswith(SCOTLAND_PREFIX), F.col("path"))).alias("ew_files"),
        F.count_distinct(F.when(F.col("path").startswith(SCOTLAND_PREFIX), F.col("path"))).alias("scot_files"),
    )
    d = dictionary_clean.select("filename", "name")
    return d.join(found, ["filename", "name"], "left").select(
        "filename", "name",
        F.coalesce("ew_files", F.lit(0)).cast("long").alias("ew_files"),
        F.coalesce("scot_files", F.lit(0)).cast("long").alias("scot_files"),
    )


# --------------------------------------------------------------------------- long facts

def _scope(lines: DataFrame, vintage: str) -> DataFrame:
    if vintage == "2011":
        return lines.where(F.col("path").startswith("2011/"))
    if vintage == "2021":
        return lines.where(F.col("path").startswith("2021/"))
    raise ValueError(f"unknown census vintage {vintage!r}")


def long_facts(lines: DataFrame, dictionary_clean: DataFrame, vintage: str = "2011") -> DataFrame:
    """One typed row per matched census cell.

    Columns: path, line_no, table_code, geo_id, name, value.  A line shorter
    than its header has null cells; repeated lines give repeated rows.
    """
    scoped = _scope(lines, vintage)
    hm = header_map(scoped, dictionary_clean)
    if vintage == "2021":
        levels = census_files(scoped).select("path", "level")
        hm = hm.join(levels.where(F.col("level") == "oa"), "path", "left_semi")
    spec = hm.groupBy("path").agg(
        F.first("table_code").alias("table_code"),
        F.min(F.when(F.col("clean_label") == GEOGRAPHY_CODE, F.col("position"))).alias("geo_pos"),
        F.collect_list(F.when(F.col("name").isNotNull(), F.struct("position", "name"))).alias("matches"),
    ).where(F.size("matches") > 0)
    # One row per file.  Read back from files its size is known, so a small one is broadcast and
    # the data lines of a large file stay where they are.
    spec = written(spec, "header_spec")
    data = normalised_lines(scoped).where((F.col("line_no") > 0) & (F.col("line") != ""))
    split = data.join(spec, "path").select(
        "path", "line_no", "table_code", "geo_pos", "matches",
        split_csv_line(F.col("line")).alias("fields"),
    )
    cells = split.select(
        "path", "line_no", "table_code",
        unquote(F.try_element_at("fields", F.col("geo_pos"))).alias("geo_id"),
        F.inline(F.transform("matches", lambda m: F.struct(
            m["name"].alias("name"),
            F.try_element_at("fields", m["position"]).alias("cell"),
        ))),
    )
    return cells.select(
        "path", "line_no", "table_code", "geo_id", "name",
        parse_count(unquote(F.col("cell"))).alias("value"),
    )


# --------------------------------------------------------------------------- hierarchy

def child_parent_pairs(directory: DataFrame, child: str, parent: str) -> DataFrame:
    """Distinct non-null (child, parent) code pairs of the postcode directory."""
    return (
        directory.select(F.col(child).alias("_child"), F.col(parent).alias("_parent"))
        .where(F.col("_child").isNotNull() & F.col("_parent").isNotNull())
        .distinct()
    )


def roll_up(facts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sum child-area values into every parent paired with the child.

    Unmatched children are dropped; one null summand makes the total null.
    For counts only: rates summed this way mean nothing.
    """
    return (
        facts.join(pairs, facts["geo_id"] == pairs["_child"])
        .groupBy(F.col("_parent").alias("geo_id"), "name")
        .agg(strict_sum("value").alias("value"))
    )


# --------------------------------------------------------------------------- merge and check

def merged_facts_2011(lines: DataFrame, dictionary_clean: DataFrame, directory: DataFrame) -> DataFrame:
    """England/Wales rows as they are plus Scottish rows rolled up to small areas.

    This is the union before any check: (geo_id, name, value).
    """
    # Each branch scans only its own files (the prefix filter reaches the
    # Parquet reader), so every line is parsed exactly once.
    ew_lines = lines.where(F.col("path").startswith(ENGLAND_WALES_PREFIX))
    sc_lines = lines.where(F.col("path").startswith(SCOTLAND_PREFIX))
    ew = long_facts(ew_lines, dictionary_clean, "2011").select("geo_id", "name", "value")
    sc = long_facts(sc_lines, dictionary_clean, "2011").select("geo_id", "name", "value")
    sc_zones = roll_up(sc, child_parent_pairs(directory, "oa11cd", "lsoa11cd"))
    return ew.unionByName(sc_zones)


def merged_facts_2021(lines: DataFrame, dictionary_clean: DataFrame, directory: DataFrame) -> DataFrame:
    """2021 output-area rows rolled up to small areas: (geo_id, name, value)."""
    facts = long_facts(lines, dictionary_clean, "2021").select("geo_id", "name", "value")
    return roll_up(facts, child_parent_pairs(directory, "oa11cd", "lsoa11cd"))


def duplicate_audit(merged: DataFrame) -> DataFrame:
    """(geo_id, name) pairs occurring more than once, with their count n."""
    return (
        merged.groupBy("geo_id", "name").agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )


def null_report(merged: DataFrame) -> DataFrame:
    """Per variable, the number of areas with no row or only null values for it."""
    n_areas = merged.select("geo_id").distinct().count()
    filled = (
        merged.groupBy("geo_id", "name")
        .agg(F.max(F.col("value").isNotNull().cast("int")).alias("has"))
        .groupBy("name").agg(F.sum("has").alias("filled"))
    )
    return filled.select("name", (F.lit(n_areas) - F.col("filled")).cast("long").alias("missing"))


def fact_cells(merged: DataFrame) -> DataFrame:
    """One row per area and variable: its value, its rows and those of them that hold a value."""
    return merged.groupBy("geo_id", "name").agg(
        F.max("value").alias("value"), F.count(F.lit(1)).alias("rows"), F.count("value").alias("filled"))


def check_cells(cells: DataFrame) -> None:
    """Fail on a repeated (geo_id, name) or on a variable with missing or null cells."""
    areas = cells.select("geo_id").distinct().count()
    variables = cells.groupBy("name").agg(
        F.max("rows").alias("rows"), F.count_if(F.col("filled") > 0).alias("filled")).orderBy("name").collect()
    repeated = [v["name"] for v in variables if v["rows"] > 1]
    if repeated:
        raise CensusCheckError("repeated (area, variable) cells for: " + ", ".join(repeated))
    missing = [f"{v['name']} ({areas - v['filled']} areas)" for v in variables if v["filled"] < areas]
    if missing:
        raise CensusCheckError("variables with missing or null cells: " + ", ".join(missing))


def check_facts(merged: DataFrame) -> None:
    """``check_cells`` for rows that are not grouped yet."""
    check_cells(fact_cells(merged))


def wide_facts(facts: DataFrame, names: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """One row per ``keys`` and one double column per variable found, in ``names`` order."""
    found = {r["name"] for r in facts.select("name").distinct().collect()}
    return facts.groupBy(*keys).pivot("name", [n for n in names if n in found]).agg(F.first("value"))


def unpivoted(wide: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Long facts (keys, name, value) of a wide table."""
    return wide.unpivot(list(keys), [f"`{c}`" for c in wide.columns if c not in keys], "name", "value")


def harmonize(merged: DataFrame, names: Sequence[str], wide_path: str | None = None) -> DataFrame:
    """Check merged long facts and optionally write the wide table; returns the long rows.

    The rows are aggregated once; the checks, the wide table and the result read the written cells.
    """
    cells = written(fact_cells(merged), "fact_cells")
    check_cells(cells)
    facts = cells.select("geo_id", "name", "value")
    if wide_path:
        wide_facts(facts, names, ["geo_id"]).write.mode("overwrite").parquet(wide_path)
    return facts


def harmonize_census(lines: DataFrame, dictionary: DataFrame, directory: DataFrame,
                     wide_path: str | None = None) -> DataFrame:
    """2011 small-area facts from England/Wales and Scottish tables: (geo_id, name, value)."""
    d = census_dictionary(dictionary)
    merged = merged_facts_2011(lines, d, directory)
    return harmonize(merged, variable_order(d), wide_path)


def harmonize_census_2021(lines: DataFrame, dictionary: DataFrame, directory: DataFrame,
                          wide_path: str | None = None) -> DataFrame:
    """2021 small-area facts from nested output-area files: (geo_id, name, value)."""
    d = census_dictionary(dictionary)
    merged = merged_facts_2021(lines, d, directory)
    return harmonize(merged, variable_order(d), wide_path)


def control_totals(facts: DataFrame, directory: DataFrame, small_areas: DataFrame, catchments: DataFrame, vintage: int) -> DataFrame:
    """Every variable's total at each stage, and what is lost where output areas become small areas.

    ``facts`` are the vintage's ``long_facts``, the others its harmonised and its apportioned rows.
    (vintage, name, source_total, small_area_total, catchment_total, dropped_areas, dropped_total): an
    output area is dropped if the directory gives it no small area.
    """
    known = child_parent_pairs(directory, "oa11cd", "lsoa11cd").select("_child", F.lit(True).alias("_known")).distinct()
    output_area = F.lit(True) if vintage == 2021 else F.col("path").startswith(SCOTLAND_PREFIX)
    rows = facts.join(known, facts["geo_id"] == known["_child"], "left").withColumn("_dropped", output_area & F.isnull("_known"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    # A struct around the id lets a missing one count as an area of its own.
    source = rows.groupBy("name").agg(
        total("value").alias("source_total"), F.count_distinct(F.when(F.col("_dropped"), F.struct("geo_id"))).alias("dropped_areas"),
        total(F.when(F.col("_dropped"), F.col("value"))).alias("dropped_total"))
    later = [df.groupBy("name").agg(total("value").alias(column)) for df, column in ((small_areas, "small_area_total"), (catchments, "catchment_total"))]
    out = source.join(later[0], "name", "left").join(later[1], "name", "left").na.fill(0.0, ["small_area_total", "catchment_total"])
    return out.select(F.lit(vintage).alias("vintage"), "name", "source_total", "small_area_total", "catchment_total", "dropped_areas", "dropped_total")


def census_change(facts_2011: DataFrame, facts_2021: DataFrame) -> DataFrame:
    """2011 and 2021 values side by side for (area, variable) pairs present in both."""
    a = facts_2011.select("geo_id", "name", F.col("value").alias("value_2011"))
    b = facts_2021.select("geo_id", "name", F.col("value").alias("value_2021"))
    return a.join(b, ["geo_id", "name"]).select(
        "geo_id", "name", "value_2011", "value_2021",
        (F.col("value_2021") - F.col("value_2011")).alias("change"),
    )


def census_rollup(facts: DataFrame, directory: DataFrame, level: str = "msoa") -> DataFrame:
    """Small-area counts summed to middle areas (``msoa``) or districts (``lad``)."""
    parent = {"msoa": "msoa11cd", "lad": "ladcd"}[level]
    rolled = roll_up(facts, child_parent_pairs(directory, "lsoa11cd", parent))
    return rolled.select(F.lit(level).alias("level"), "geo_id", "name", "value")


def apportion(facts: DataFrame, crosswalk: DataFrame, targets: Sequence[str],
              weight: str = "area_pct") -> DataFrame:
    """Areal interpolation: each target gets the sum of value x weight over its areas.

    Every fact row meets every crosswalk row of its area; areas without weights
    drop out, and one null term makes the target's value null.  Rows whose
    first target key is null are removed.  For counts only.
    """
    xw = crosswalk.select(F.col("geo_id").alias("_xw_geo"), *targets, weight)
    joined = facts.join(xw, facts["geo_id"] == xw["_xw_geo"])
    out = joined.groupBy(*targets, "name").agg(
        strict_sum(F.col("value") * F.col(weight)).alias("value"))
    return out.where(F.col(targets[0]).isNotNull())


# --------------------------------------------------------------------------- directory

HIERARCHY_COLUMNS = ["oa11cd", "lsoa11cd", "msoa11cd", "ladcd", "lsoa11nm", "msoa11nm", "ladnm"]


def area_hierarchy(directory: DataFrame, path: str | None = None) -> DataFrame:
    """Distinct area hierarchy rows of the postcode directory (exact comparison)."""
    out = directory.select(*HIERARCHY_COLUMNS).distinct()
    if path:
        out.write.mode("overwrite").parquet(path)
        return out.sparkSession.read.parquet(path)
    return out


# Level, its code column, its parent column and its name column.
HIERARCHY_LEVELS = [
    ("oa", "oa11cd", "lsoa11cd", None),
    ("lsoa", "lsoa11cd", "msoa11cd", "lsoa11nm"),
    ("msoa", "msoa11cd", "ladcd", "msoa11nm"),
    ("lad", "ladcd", None, "ladnm"),
]


def hierarchy_conflicts(directory: DataFrame) -> DataFrame:
    """Area codes given more than one parent or more than one name by the directory."""
    parts = []
    for level, code, parent, name in HIERARCHY_LEVELS:
        p = F.count_distinct(F.col(parent)) if parent else F.lit(0)
        n = F.count_distinct(F.col(name)) if name else F.lit(0)
        parts.append(
            directory.where(F.col(code).isNotNull()).groupBy(F.col(code).alias("code"))
            .agg(p.cast("long").alias("parents"), n.cast("long").alias("names"))
            .select(F.lit(level).alias("level"), "code", "parents", "names")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where("parents > 1 or names > 1")


# ---------------------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables stating what the directory jobs return.

DISTINCT_AREA_HIERARCHY_SQL = """
SELECT DISTINCT oa11cd, lsoa11cd, msoa11cd, ladcd, lsoa11nm, msoa11nm, ladnm FROM postcode_directory
"""

HIERARCHY_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT 'oa' AS level, oa11cd AS code, CAST(count(DISTINCT lsoa11cd) AS BIGINT) AS parents, CAST(0 AS BIGINT) AS names
  FROM postcode_directory WHERE oa11cd IS NOT NULL GROUP BY oa11cd
  UNION ALL
  SELECT 'lsoa', lsoa11cd, count(DISTINCT msoa11cd), count(DISTINCT lsoa11nm)
  FROM postcode_directory WHERE lsoa11cd IS NOT NULL GROUP BY lsoa11cd
  UNION ALL
  SELECT 'msoa', msoa11cd, count(DISTINCT ladcd), count(DISTINCT msoa11nm)
  FROM postcode_directory WHERE msoa11cd IS NOT NULL GROUP BY msoa11cd
  UNION ALL
  SELECT 'lad', ladcd, 0, count(DISTINCT ladnm)
  FROM postcode_directory WHERE ladcd IS NOT NULL GROUP BY ladcd
) WHERE parents > 1 OR names > 1
"""
