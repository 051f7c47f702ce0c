"""Column expressions shared by the operators.

All are built-in Spark expressions, so they run inside whole-stage codegen.
Spark 4 runs with ANSI mode on, hence the ``try_*`` forms for lenient casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A number as a lenient parser reads it: also '.5', '5.' and exponents, but
# never 'NaN', 'Infinity' or type suffixes such as '1d'.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# The security identifier placeholder that filings use for "no CUSIP".
ZERO_CUSIP = "000000000"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove surrounding white space, newlines and Unicode spaces included."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+\z", "")


def norm_id(c: str | Column) -> Column:
    """Identifier as compared: stripped and upper-cased."""
    return F.upper(strip(c))


def decimal_or_null(c: str | Column, scale: int = 6) -> Column:
    """Text that is a plain decimal number, as an exact decimal; else null."""
    return F.when(col(c).rlike(DECIMAL_TEXT), col(c).try_cast(f"decimal(38,{scale})"))


def number_or_null(c: str | Column) -> Column:
    """Text that reads as a finite number, as a double; else null."""
    return F.when(col(c).rlike(NUMBER_TEXT), strip(c).try_cast("double"))


def is_number(c: str | Column) -> Column:
    return F.coalesce(col(c).rlike(NUMBER_TEXT), F.lit(False))


def text_map(c: str | Column) -> Column:
    """The fields of a text that is one JSON object and nothing else, as texts; else null.

    A parser stops after the first value, so the text is read as the only
    item of a list, where anything behind it is an error.
    """
    items = F.from_json(F.concat(F.lit("["), col(c), F.lit("]")), "array<map<string,string>>")
    return F.when(col(c).rlike(r"^\s*\{") & (F.size(items) == 1), F.get(items, 0))


def pad_cik(c: str | Column) -> Column:
    """A CIK of 1 to 10 digits, left-padded with zeros to 10; others as given."""
    s = strip(c)
    return F.when(s.rlike(r"^[0-9]{1,10}\z"), F.lpad(s, 10, "0")).otherwise(s)


def unpad_cik(c: str | Column) -> Column:
    """A CIK without its leading zeros ('' for all zeros)."""
    return F.regexp_replace(strip(c), r"^0+", "")


def iso_utc(c: Column) -> Column:
    """A timestamp as ISO-8601 text (microseconds, UTC offset)."""
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
