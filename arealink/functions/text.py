"""String expressions: label cleaning, CSV field splitting and postcode parts.

Everything here builds a ``Column`` from built-in Spark functions, so it stays
inside whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that decompose into several ASCII letters rather than one.
_MULTI_LETTER_FOLDS = {
    "ß": "ss",
    "Æ": "AE",
    "æ": "ae",
    "Œ": "OE",
    "œ": "oe",
    "Þ": "TH",
    "þ": "th",
    "Ĳ": "IJ",
    "ĳ": "ij",
}

# Letters with no canonical decomposition but an obvious ASCII base.
_STROKE_FOLDS = {
    "Ø": "O",
    "ø": "o",
    "Đ": "D",
    "đ": "d",
    "Ð": "D",
    "ð": "d",
    "Ł": "L",
    "ł": "l",
    "Ħ": "H",
    "ħ": "h",
    "ı": "i",
}


def _single_letter_folds() -> tuple[str, str]:
    """Accented Latin letters mapped to their unaccented base.

    Covers U+00C0..U+024F and U+1E00..U+1EFF, where Welsh has letters.

    The table is derived from Unicode canonical decomposition: a letter folds
    to the first character of its NFKD form when that character is ASCII.
    """
    src, dst = [], []
    for code in [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        ch = chr(code)
        if ch in _MULTI_LETTER_FOLDS:
            continue
        if ch in _STROKE_FOLDS:
            src.append(ch)
            dst.append(_STROKE_FOLDS[ch])
            continue
        base = unicodedata.normalize("NFKD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST = _single_letter_folds()

# A comma and the field after it; commas between double quotes belong to the field.  Every part is
# possessive, so that a line is read once from left to right.
_CSV_FIELD = r',((?:[^",]*+"[^"]*+")*+[^,]*+)'

# Outer white space that cells and labels lose.
WHITE_SPACE = " \t\r\n\x0b\x0c\xa0"


def trimmed(col: Column) -> Column:
    """The text without white space at its ends."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def fold_ascii(col: Column) -> Column:
    """Replace accented Latin letters by their ASCII base letters."""
    out = col
    for ch, rep in _MULTI_LETTER_FOLDS.items():
        out = F.replace(out, F.lit(ch), F.lit(rep))
    return F.translate(out, _FOLD_SRC, _FOLD_DST)


def clean_label(col: Column) -> Column:
    """Normalise a label to snake_case, the form used for variable names.

    Quotes are dropped, ``%`` becomes ``percent`` and ``#`` becomes ``number``,
    letters are folded to ASCII, camelCase boundaries get an underscore, every
    run of other characters becomes one underscore, the result is lower-cased
    and trimmed of underscores, and a leading digit gets an ``x`` prefix.
    Uniqueness suffixes are added by the caller, who knows the scope.
    """
    s = F.regexp_replace(col, r"['\"]", "")
    s = F.replace(s, F.lit("%"), F.lit(" percent "))
    s = F.replace(s, F.lit("#"), F.lit(" number "))
    s = fold_ascii(s)
    s = F.regexp_replace(s, r"([a-z0-9])([A-Z])", "$1_$2")
    s = F.regexp_replace(s, r"[^A-Za-z0-9]+", "_")
    s = F.lower(s)
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.when(s.rlike(r"^[0-9]"), F.concat(F.lit("x"), s)).otherwise(s)


def split_csv_line(line: Column) -> Column:
    """Split one CSV line into its raw fields (quotes kept)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """Trim a raw CSV field and undo double-quote quoting (``""`` is one quote)."""
    t = trimmed(field)
    quoted = t.rlike(r'^".*"$')
    inner = F.replace(F.regexp_extract(t, r'^"(.*)"$', 1), F.lit('""'), F.lit('"'))
    return trimmed(F.when(quoted, inner).otherwise(t))


def table_code(file_name: Column) -> Column:
    """Two capitals and three digits at the start of a file name, else null."""
    return F.regexp_substr(file_name, F.lit(r"^[A-Z]{2}[0-9]{3}"))


def postcode_sector(postcode: Column) -> Column:
    """Postcode without its last two characters; spacing is left untouched."""
    return F.left(postcode, F.length(postcode) - 2)


def postcode_area(postcode: Column) -> Column:
    """Leading run of non-digit characters of a postcode, null if there is none."""
    return F.regexp_substr(postcode, F.lit(r"^\D+"))


def unite(*cols: Column, sep: str = "_") -> Column:
    """Join values with ``sep``, writing a missing part as ``NA``."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("NA")) for c in cols])
