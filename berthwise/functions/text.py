"""Column expressions for cleaning source text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from berthwise import settings

# The characters with the Unicode White_Space property: tab to carriage
# return, space, next line, no-break space, ogham space mark, en quad to hair
# space, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.  Plain trim() only removes spaces.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

ASCII_WHITE_SPACE = "".join(c for c in UNICODE_WHITE_SPACE if c.isascii())


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def sanitize_name(col: Column) -> Column:
    """Replace space ; { } ( ) newline tab = by '_' in a column name."""
    return F.regexp_replace(col, settings.SANITIZE_PATTERN, "_")


def sanitize_keys(fields: Column) -> Column:
    """Sanitize every key of a field map, keeping entry order and values.

    Keys that become equal get their position as a suffix, except the first.
    """
    def unique(names: Column) -> Column:
        numbered = F.transform(
            names, lambda name, i: F.when(F.array_position(names, name) == i + 1, name).otherwise(F.concat(name, F.lit("_"), i + 1))
        )
        return F.when(F.size(F.array_distinct(names)) < F.size(names), numbered).otherwise(names)

    return F.map_from_arrays(_once(F.transform(F.map_keys(fields), sanitize_name), unique), F.map_values(fields))


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space at both ends (a character-set trim, no regex).

    A trim looks up characters in its whole set, so plain ASCII texts get the short one.
    """
    is_ascii = F.octet_length(col) == F.char_length(col)
    return F.when(is_ascii, F.btrim(col, F.lit(ASCII_WHITE_SPACE))).otherwise(F.btrim(col, F.lit(UNICODE_WHITE_SPACE)))


def clean_text(col: Column) -> Column:
    """Strip white space; blank markers ('', 'nan', 'None', '<NA>') become null."""
    stripped = strip_ws(col)
    return F.when(~stripped.isin(*settings.BLANK_MARKERS), stripped)


def to_count(text: Column) -> Column:
    """An optional minus and ASCII digits, commas ignored, as an int; else null."""
    digits = F.regexp_replace(text, ",", "")
    return F.when(digits.rlike(r"^-?[0-9]+$"), digits.try_cast("int"))


def split_packed(text: Column) -> Column:
    """Split a packed 'discharge / loading / shift' cell into three int counts.

    Returns an array of three nullable ints.  Parts are separated by '/', '|'
    or their full-width forms; each part is trimmed, empty parts are dropped
    and commas removed.  A part that is not all ASCII digits is null, so a
    negative count becomes null.
    """
    parts = F.split(F.coalesce(text, F.lit("")), "[/|／｜]")
    trimmed = F.transform(parts, strip_ws)
    kept = F.filter(trimmed, lambda p: p != "")
    no_commas = F.transform(kept, lambda p: F.regexp_replace(p, ",", ""))

    def counts(found: Column) -> Column:
        values = [F.get(found, i) for i in range(3)]
        return F.array(*[F.when(value.rlike("^[0-9]+$"), value.try_cast("int")) for value in values])

    return _once(no_commas, counts)
