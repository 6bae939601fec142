"""Packed extra-element fields such as 'Cu0.15，Al0.028': tokens, names and amounts.

All parsing is array expressions evaluated inside the JVM, one row at a time with no
shuffle: split on the separator, cut each token at its first ASCII digit, keep the last
repeat of each name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quench.functions.cells import PLAIN_NUMBER, col_of, is_missing_cell
from quench.schema import FULLWIDTH_COMMA


def is_missing_field(c: str | Column) -> Column:
    """A packed field with nothing in it: NULL, '', '-' or '0'."""
    return is_missing_cell(c, zero_is_missing=True)


def token_struct(t: Column) -> Column:
    """struct(token, name, rest, value, valid) of one token.

    name is the text before the first ASCII digit (NULL without a digit), rest the text from
    that digit on, value the rest as a plain number (NULL if it is not one).
    """
    has_digit = t.rlike("[0-9]")
    name = F.when(has_digit, F.regexp_extract(t, r"(?s)^([^0-9]*)", 1))
    rest = F.when(has_digit, F.regexp_extract(t, r"(?s)^[^0-9]*([0-9].*)$", 1))
    value = F.when(rest.rlike(PLAIN_NUMBER), rest.cast("double"))
    return F.struct(
        t.alias("token"),
        name.alias("name"),
        rest.alias("rest"),
        value.alias("value"),
        (name.isNotNull() & value.isNotNull()).alias("valid"),
    )


def parse_tokens(c: str | Column, sep: str = FULLWIDTH_COMMA) -> Column:
    """Array of token structs; empty pieces are kept (they have no digit, so they are invalid)."""
    return F.transform(F.split(col_of(c), sep, -1), token_struct)


def has_bad_token(tokens: Column) -> Column:
    """True when some token lacks a digit or its rest is no plain number."""
    return F.exists(tokens, lambda t: ~t["valid"])


def last_token_value(tokens: Column, name: str, valid_only: bool = True) -> Column:
    """Amount of the last token named exactly ``name``; NULL when no token names it."""
    if valid_only:
        matching = F.filter(tokens, lambda t: t["valid"] & (t["name"] == F.lit(name)))
    else:
        matching = F.filter(tokens, lambda t: t["name"] == F.lit(name))
    return F.try_element_at(matching, F.lit(-1))["value"]


def last_of_each_name(tokens: Column) -> Column:
    """Valid tokens whose name does not recur later in the field: the last repeat wins."""
    valid = F.filter(tokens, lambda t: t["valid"])
    return F.filter(
        valid,
        lambda t, i: ~F.exists(
            F.slice(valid, i + 2, F.greatest(F.size(valid), F.lit(1))), lambda u: u["name"] == t["name"]
        ),
    )
