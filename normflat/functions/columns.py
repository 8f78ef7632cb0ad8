"""Column expressions that parse sheet cells and format report cells.

Every function takes and returns a ``Column`` and is built only from Spark's
built-in functions, so it stays inside whole-stage code generation and runs
on the executors next to the data. Separators and patterns are arguments
with the car-maker defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: Unicode white space plus the
# four ASCII information separators (U+001C to U+001F).
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
STRIP_PATTERN = r"(?U)^" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+\z"

# Day-first text dates: a day of one or two digits (a one-digit day may carry
# one leading space), a month of one or two digits and exactly four year digits.
DAY_FIRST_DATE_PATTERN = r"^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/(1[0-2]|0[1-9]|[1-9])/([0-9]{4})\z"

# An integer field: optional sign, surrounded by optional ASCII white space.
INTEGER_FIELD_PATTERN = r"^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} ]*([+-]?[0-9]+)[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} ]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, like ``str.strip()``.

    ``trim`` only removes spaces, so a regular expression is used instead.
    """
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def split_list(c: Column | str, sep: str = ", ") -> Column:
    """Split on an exact separator, keeping empty and repeated items untrimmed."""
    return F.split(_col(c), _regex_quote(sep), -1)


def split_clean_list(c: Column | str, delete: str = "\n\t", sep: str = ",") -> Column:
    """Delete the given characters, split on ``sep`` and strip every item."""
    parts = F.split(F.translate(_col(c), delete, ""), _regex_quote(sep), -1)
    return F.transform(parts, strip_text)


def split_last_head(c: Column | str, sep: str = ", ") -> Column:
    """Text before the last ``sep``; null when ``sep`` does not occur."""
    c = _col(c)
    tail = F.substring_index(c, sep, -1)
    head_len = F.char_length(c) - F.char_length(tail) - F.lit(len(sep))
    return F.when(c.contains(sep), c.substr(F.lit(1), head_len))


def split_last_tail(c: Column | str, sep: str = ", ") -> Column:
    """Text after the last ``sep``; the whole value when ``sep`` does not occur."""
    return F.substring_index(_col(c), sep, -1)


def parse_int_field(c: Column | str, type_name: str = "bigint") -> Column:
    """Read an integer with optional sign and surrounding ASCII white space.

    Anything else (decimals, digit separators, empty text, overflow) is null.
    """
    return F.regexp_extract(_col(c), INTEGER_FIELD_PATTERN, 1).try_cast(type_name)


def parse_pairs(c: Column | str, line_sep: str = "\n", sep: str = ": ") -> Column:
    """Split lines and parse each ``year: amount`` into ``struct<year:int,income:bigint>``.

    Fields after the second are ignored. When either of the first two fields
    is not an integer, both are null. Each step is a pass of its own, because an
    expression that occurs twice within one pass is computed twice.
    """
    lines = F.transform(F.split(_col(c), _regex_quote(line_sep), -1), lambda line: F.split(line, _regex_quote(sep), -1))
    pairs = F.transform(lines, lambda parts: F.struct(
        parse_int_field(F.get(parts, 0), "int").alias("year"), parse_int_field(F.get(parts, 1), "bigint").alias("income")))
    return F.transform(pairs, lambda pair: F.struct(
        F.when(pair["income"].isNotNull(), pair["year"]).alias("year"),
        F.when(pair["year"].isNotNull(), pair["income"]).alias("income")))


def parse_day_first_date(c: Column | str) -> Column:
    """Parse ``D/M/YYYY`` text into a date; null unless it is a real date of year 1 or later."""
    c = _col(c)
    day = F.regexp_extract(c, DAY_FIRST_DATE_PATTERN, 1)
    month = F.regexp_extract(c, DAY_FIRST_DATE_PATTERN, 2)
    year = F.regexp_extract(c, DAY_FIRST_DATE_PATTERN, 3)
    iso = F.concat_ws("-", year, F.lpad(F.trim(month), 2, "0"), F.lpad(F.trim(day), 2, "0"))
    return F.when(c.rlike(DAY_FIRST_DATE_PATTERN) & (year != F.lit("0000")), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_date(text: Column | str, native: Column | str) -> Column:
    """A native date cell wins; otherwise the day-first text is parsed."""
    return F.coalesce(_col(native), parse_day_first_date(text))


def parse_flag(c: Column | str, true_value: str = "Y") -> Column:
    """True only for exactly ``true_value``; null and anything else are false."""
    return _col(c).eqNullSafe(F.lit(true_value))


def format_date(c: Column | str, pattern: str = "dd.MM.yyyy") -> Column:
    """Print a date as day.month.year with a four-digit year."""
    return F.date_format(_col(c), pattern)


def format_flag(c: Column | str, yes: str = "Y", no: str = "N") -> Column:
    """Print a boolean as Y if it is true, else N."""
    return F.when(_col(c), F.lit(yes)).otherwise(F.lit(no))


def concat_label(left: Column | str, right: Column | str, sep: str = ", ") -> Column:
    """``left + sep + right``; null when either part is null."""
    return F.concat(_col(left), F.lit(sep), _col(right))


def format_pair(year: Column | str, amount: Column | str, sep: str = ": ") -> Column:
    """Print two integers as ``year: amount`` in plain decimal form."""
    return F.concat(_col(year).cast("string"), F.lit(sep), _col(amount).cast("string"))


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))


def row_hashes(columns: list[str]) -> list[Column]:
    """Two independent 64-bit hashes of a row, in which null differs from any value."""
    cells = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), *cells) for seed in (1, 2)]


def _regex_quote(sep: str) -> str:
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
