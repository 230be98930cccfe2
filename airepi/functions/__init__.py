"""Column expressions shared by the staging, dimension, fact and analysis jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Pattern for an airline code: the first run of three ASCII letters anywhere
# in the callsign, case kept.
AIRLINE_CODE_PATTERN = "[A-Za-z]{3}"


def airline_code(callsign: ColumnOrName) -> Column:
    """First run of three ASCII letters in the callsign; '' when there is none.

    ``regexp_extract`` returns '' for no match (``regexp_substr`` would give
    null); the empty code is a valid airline. A null callsign stays null.
    """
    return F.regexp_extract(_c(callsign), AIRLINE_CODE_PATTERN, 0)


def date_key_from_timestamp(ts_text: ColumnOrName, strict: bool = True) -> Column:
    """``yyyyMMdd`` integer from the first ten characters of a text timestamp.

    Text that is not a date fails the job, under ANSI mode; without ``strict``
    it gives null.
    """
    digits = F.replace(F.substring(_c(ts_text), 1, 10), F.lit("-"), F.lit(""))
    return digits.cast("int") if strict else digits.try_cast("int")


def date_key_from_date(date_text: ColumnOrName, strict: bool = True) -> Column:
    """``yyyyMMdd`` integer from ``yyyy-MM-dd`` text; text that is not a date fails, or is null without ``strict``."""
    digits = F.replace(_c(date_text), F.lit("-"), F.lit(""))
    return digits.cast("int") if strict else digits.try_cast("int")


def month_key(date_key: ColumnOrName) -> Column:
    """``yyyyMM`` integer of a ``yyyyMMdd`` key."""
    return (_c(date_key) / 100).cast("int")


def date_of_key(date_key: ColumnOrName) -> Column:
    """Calendar date of a ``yyyyMMdd`` integer key."""
    return F.to_date(_c(date_key).cast("string"), "yyyyMMdd")


def join_keywords(keywords: ColumnOrName) -> Column:
    """Keywords joined by ',' in list order, null elements skipped; a null list gives ''."""
    return F.concat_ws(",", _c(keywords))


def normalize_keyword(keyword: ColumnOrName) -> Column:
    """Trim blanks, lower-case, drop leading '#' signs: ``Mask``, `` mask`` and ``#MASK`` agree."""
    return F.regexp_replace(F.lower(F.trim(_c(keyword))), "^#+", "")


def normalize_country(code: ColumnOrName) -> Column:
    """Country code of a post, trimmed of blanks and upper-cased."""
    return F.upper(F.trim(_c(code)))


def whole_number(value: ColumnOrName) -> Column:
    """Round a float head count to the nearest integer, as bigint: worldwide counts are beyond the int range."""
    return F.round(_c(value)).cast("bigint")


def narrow_to_int(value: ColumnOrName) -> Column:
    """Round a head count to the nearest integer for a column of type int; null if it is beyond that type's range."""
    return F.round(_c(value)).try_cast("int")


def date_key(d: ColumnOrName) -> Column:
    """``yyyyMMdd`` integer of a date."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_week(d: ColumnOrName) -> Column:
    """ISO week number; 2021-01-03 falls in week 53 of the previous ISO year."""
    return F.weekofyear(_c(d))


def day_of_week(d: ColumnOrName) -> Column:
    """Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_c(d))


def is_weekday(d: ColumnOrName) -> Column:
    """1 from Monday to Friday, 0 on Saturday and Sunday."""
    return F.when(F.dayofweek(_c(d)).isin(1, 7), F.lit(0)).otherwise(F.lit(1))


def is_month_end(d: ColumnOrName) -> Column:
    """1 on the last day of its month, else 0."""
    d = _c(d)
    return (d == F.last_day(d)).cast("int")


def month_name(d: ColumnOrName, pad: bool = False) -> Column:
    """Full English month name; ``pad`` blank-pads it to nine characters."""
    name = F.date_format(_c(d), "MMMM")
    return F.rpad(name, 9, " ") if pad else name


def day_name(d: ColumnOrName, pad: bool = False) -> Column:
    """Full English day name; ``pad`` blank-pads it to nine characters."""
    name = F.date_format(_c(d), "EEEE")
    return F.rpad(name, 9, " ") if pad else name


def file_base_name(path: ColumnOrName) -> Column:
    """Part of a path or URI after the last '/'."""
    return F.substring_index(_c(path), "/", -1)


def file_month(file_name: ColumnOrName) -> Column:
    """Six-digit ``yyyyMM`` month that follows 'flights_' in a landed file name."""
    return F.regexp_extract(_c(file_name), r"flights_(\d{6})", 1)


def byte_length(text: ColumnOrName) -> Column:
    """Length of a text value in UTF-8 bytes."""
    return F.octet_length(_c(text))
