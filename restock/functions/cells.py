"""Reading text cells the way a headed-CSV reader does.

Cells of raw drops are text.  These expressions decide which texts are
nulls, which read as numbers and what number they read as, so every rule,
the duplicate check and the request builder agree on one reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts a headed-CSV reader treats as a missing value (pandas defaults).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# A decimal number after trimming spaces: sign, digits with an optional
# fraction (or a fraction alone), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A base-10 integer after trimming spaces.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def sql_string(text: str) -> str:
    """Quote a Python string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


NULL_TOKEN_SQL = "array(" + ", ".join(sql_string(t) for t in NULL_TOKENS) + ")"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric(c: Column | str) -> Column:
    """True for a non-null cell that reads as a decimal number."""
    return F.regexp_like(F.trim(col_of(c)), F.lit(NUMBER_PATTERN))


def is_integer_text(c: Column | str) -> Column:
    return F.regexp_like(F.trim(col_of(c)), F.lit(INTEGER_PATTERN))


def to_number(c: Column | str) -> Column:
    """The cell's number as a double, or null when it does not read as one."""
    cc = col_of(c)
    return F.when(is_numeric(cc), F.trim(cc).try_cast("double"))


def canonical_cell(c: Column | str) -> Column:
    """Text that is equal for equal cells: numbers by value, text verbatim, null stays null.

    Integers too long for a double keep all their digits.
    """
    cc = col_of(c)
    number = F.concat(F.lit("n:"), (to_number(cc) + F.lit(0.0)).cast("string"))
    digits = F.concat(F.lit("i:"), F.regexp_replace(F.trim(cc), r"^\+?(-?)0*", "$1"))
    return F.when((F.length(cc) > 15) & is_integer_text(cc), digits).otherwise(F.coalesce(number, F.concat(F.lit("t:"), cc)))


def truncate_to_long(c: Column | str) -> Column:
    """Read the cell as a number and truncate toward zero; null if not numeric or too large."""
    return to_number(c).try_cast("long")


def truncate_to_int(c: Column | str) -> Column:
    return to_number(c).try_cast("int")


def csv_cell(c: Column | str) -> Column:
    """Render one value as a CSV cell: null is empty, quote when needed."""
    cc = col_of(c).cast("string")
    needs_quotes = cc.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(cc, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cc.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(cc)


def csv_line(cols: list[Column]) -> Column:
    """Join rendered cells with commas into one CSV line."""
    return F.concat_ws(",", *[csv_cell(c) for c in cols])
