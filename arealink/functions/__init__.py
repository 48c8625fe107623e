"""Column expressions used across the jobs; all run inside the JVM."""

from arealink.functions.text import (
    clean_label,
    fold_ascii,
    postcode_area,
    postcode_sector,
    split_csv_line,
    table_code,
    unite,
    unquote,
)
from arealink.functions.numbers import (
    is_decimal,
    parse_count,
    strict_sum,
    to_number,
)

__all__ = [
    "clean_label",
    "fold_ascii",
    "is_decimal",
    "parse_count",
    "postcode_area",
    "postcode_sector",
    "split_csv_line",
    "strict_sum",
    "table_code",
    "to_number",
    "unite",
    "unquote",
]
