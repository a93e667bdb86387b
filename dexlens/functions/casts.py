"""Lenient casts from feed text to typed values.

Feeds are dirty: numbers with decimal commas, ``n/a``, booleans spelled many
ways, timestamps in several formats.  A value that does not follow the rule
becomes NULL and the row is kept.  The rules do not depend on ANSI mode or on
the session time zone, and the same rules are spelled in SQL below so that
DuckDB checks can reproduce them.

* int:       trim, drop one trailing ``.digits``, then a signed 32-bit integer
* double:    decimal text with optional sign and exponent, or ``NaN``
* boolean:   true/t/yes/y/1 and false/f/no/n/0, any case, trimmed
* timestamp: exactly ``yyyy-MM-dd HH:mm:ss``, a real calendar time, read as UTC
* date:      exactly ``yyyy-MM-dd``, a real calendar day
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Spellings accepted for booleans, after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: str | Column) -> Column:
    text = F.regexp_replace(F.trim(_col(c)), r"[.][0-9]*$", "")
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def lenient_double(c: str | Column) -> Column:
    text = F.trim(_col(c))
    return (F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
            .when(F.lower(text) == "nan", F.lit(float("nan"))))


def lenient_boolean(c: str | Column) -> Column:
    text = F.lower(F.trim(_col(c)))
    return (F.when(text.isin(*TRUE_WORDS), F.lit(True))
            .when(text.isin(*FALSE_WORDS), F.lit(False)))


def strict_timestamp(c: str | Column) -> Column:
    text = _col(c)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(text.rlike(TIMESTAMP_TEXT), parsed)


def strict_date(c: str | Column) -> Column:
    text = _col(c)
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


CASTS = {
    "int": lenient_int,
    "double": lenient_double,
    "boolean": lenient_boolean,
    "timestamp": strict_timestamp,
    "date": strict_date,
}


def lenient_cast(c: str | Column, type_name: str) -> Column:
    return CASTS[type_name](c)


# The same rules in DuckDB SQL, as templates over a column expression ``{c}``.
SQL_CASTS = {
    "int": ("CASE WHEN regexp_matches(regexp_replace(trim({c}), '[.][0-9]*$', ''), '^[+-]?[0-9]+$') "
            "THEN TRY_CAST(regexp_replace(trim({c}), '[.][0-9]*$', '') AS INTEGER) END"),
    "double": ("CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
               "THEN TRY_CAST(trim({c}) AS DOUBLE) "
               "WHEN lower(trim({c})) = 'nan' THEN 'NaN'::DOUBLE END"),
    "boolean": ("CASE WHEN lower(trim({c})) IN ('true', 't', 'yes', 'y', '1') THEN TRUE "
                "WHEN lower(trim({c})) IN ('false', 'f', 'no', 'n', '0') THEN FALSE END"),
    "timestamp": ("CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
                  "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"),
    "date": ("CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
             "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"),
}


def sql_cast(column_sql: str, type_name: str) -> str:
    return SQL_CASTS[type_name].format(c=column_sql)
