"""Column expressions shared by the jobs.  All are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def required(c: Column | str, message: str) -> Column:
    """``c`` itself, but the job fails with ``message`` where it is NULL."""
    c = col_or_name(c)
    return F.when(c.isNull(), F.raise_error(F.lit(message))).otherwise(c)


def collection_size(c: Column | str) -> Column:
    """Number of entries of a map or array; 0 for NULL (never -1)."""
    c = col_or_name(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c)).cast("bigint")


def year_prefix(c: Column | str, what: str = "yelping_since") -> Column:
    """First four characters as an integer year; fails unless they are digits."""
    head = F.substring(col_or_name(c), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} does not start with a four-digit year: "),
                               F.coalesce(col_or_name(c), F.lit("NULL")))))


def strip_quotes(c: Column | str) -> Column:
    """Remove every single-quote character at both ends of the text."""
    return F.btrim(col_or_name(c), F.lit("'"))


def split_fields(c: Column | str, sep: str) -> Column:
    """Split at every occurrence of a literal separator, keeping empty fields."""
    import re
    return F.split(col_or_name(c), re.escape(sep), -1)


def parse_double(c: Column | str, what: str) -> Column:
    """Text to double; fails the job (with the text) unless it is a decimal number.

    '4' and '4.0' both give 4.0; surrounding blanks are ignored.  A cast alone
    would also take '4d', '0x1p3' and 'NaN'.
    """
    c = col_or_name(c)
    parsed = F.when(c.rlike(DECIMAL), c.try_cast("double"))
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"unparsable {what}: '"), F.coalesce(c, F.lit("NULL")),
                               F.lit("'"))))


def min_max(c: Column | str, lo: float, hi: float) -> Column:
    """``(x - lo) / (hi - lo)``, and 0.0 for a constant feature."""
    c = col_or_name(c).cast("double")
    if hi == lo:
        return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
    return (c - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def format_double(c: Column | str) -> Column:
    """Shortest decimal text that reads back to the same double ('4.0', '3.5').

    Spark's double-to-text cast already picks the shortest round-tripping
    digits; outside [0.001, 10^7) it writes them in scientific notation,
    which is rewritten here as a plain decimal ('8.9E-4' -> '0.00089',
    '1.0E7' -> '10000000.0').  NaN and infinities keep Spark's spelling.
    """
    text = col_or_name(c).cast("double").cast("string")
    mantissa = F.substring_index(text, "E", 1)
    exponent = F.substring_index(text, "E", -1).cast("int")
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(mantissa, "^-", ""), "\\.", "")
    significant = F.regexp_replace(digits, "0+$", "")
    significant = F.when(significant == "", F.lit("0")).otherwise(significant)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), significant)
    whole = exponent + 1
    large = F.concat(sign, F.when(
        F.length(significant) <= whole,
        F.concat(significant, F.repeat(F.lit("0"), whole - F.length(significant)), F.lit(".0")),
    ).otherwise(F.concat(F.substring(significant, F.lit(1), whole), F.lit("."),
                         F.substring(significant, whole + 1, F.lit(400)))))
    plain = F.when(exponent < 0, small).otherwise(large)
    return F.when(text.contains("E"), plain).otherwise(text)
