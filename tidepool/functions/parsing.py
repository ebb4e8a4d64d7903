"""The subscription-line grammar as Spark column expressions (JVM side, codegen).

A line is split at every run of characters other than ASCII letters, ASCII digits and
underscore; empty tokens count. Token 1, lower-cased, is the customer (empty when the
line starts with a separator). Token 2 must be one or more ASCII digits whose value fits a
signed 64-bit integer; leading zeros are allowed. Further tokens are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator class of the grammar: anything but ASCII word characters.
SEPARATOR_PATTERN = r"[^A-Za-z0-9_]+"
DIGITS_PATTERN = r"^[0-9]+$"


def tokens(line: Column) -> Column:
    return F.split(line, SEPARATOR_PATTERN, -1)


def customer_token(line: Column) -> Column:
    """Token 1, lower-cased: the customer name as identity (case never matters)."""
    return F.lower(F.get(tokens(line), 0))


def id_token(line: Column) -> Column:
    """Token 2, as text (null when the line has fewer than two tokens)."""
    return F.get(tokens(line), 1)


def parsed_id(line: Column) -> Column:
    """Token 2 as a BIGINT, or null when it is missing, not all digits, or overflows."""
    tok = id_token(line)
    return F.when(tok.rlike(DIGITS_PATTERN), tok.try_cast("bigint"))


def normalize_name(name: Column) -> Column:
    """Customer identity ignores case; names are not trimmed."""
    return F.lower(name)
