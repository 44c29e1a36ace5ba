"""Strict number parsing for feed fields.

Spark 4 runs with ANSI mode, so a plain cast fails the whole job on a bad
line. These helpers validate the text first and use ``try_cast`` so a bad value
becomes null and the line is quarantined instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.schema import PRICE

# A plain decimal numeral: optional sign, digits with an optional fraction.
# No exponent, underscores, white space, nan or inf.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# An integer numeral; white space around it is allowed.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"


def parse_price_text(text: Column) -> Column:
    """A plain decimal numeral as DECIMAL(18,6), rounded half up; null if not one."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(PRICE))


def parse_integer_text(text: Column, type_name: str) -> Column:
    """An integer numeral (white space around it ignored) that fits ``type_name``."""
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text, F.lit("\t\n\u000b\f\r ")).try_cast(type_name))


def cast_numbers(df, types: dict[str, str]):
    """Parse text columns to numbers by name: ``price`` gives DECIMAL(18,6), any
    other type name an integer of that type; invalid text gives null."""
    return df.select(
        *[
            (parse_price_text(F.col(c)) if types.get(c) == "price" else parse_integer_text(F.col(c), types[c])).alias(c)
            if c in types
            else F.col(c)
            for c in df.columns
        ]
    )
