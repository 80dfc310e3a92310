"""Split CSV lines into fields and parse numeric fields more strictly than a cast does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotdraw.functions.money import MAX_AMOUNT, to_cents

# Regex patterns as SQL literals. Possessive quantifiers let a field of any length match without recursion.
INTEGER_PATTERN = r"r'\A[+-]?[0-9]++\z'"
DECIMAL_PATTERN = r"r'\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z'"
_FIELD_PATTERN = r"""r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'"""

# Decimals with up to this many digits round-trip through a double.
_DOUBLE_DIGITS = 15


def strip_line_ending(line: str) -> Column:
    return F.expr(
        f"IF(endswith({line}, chr(13)), left({line}, length({line}) - 1), {line})"
    )


def is_non_blank(line: str) -> Column:
    """Return whether a line contains anything other than spaces and its line ending."""
    return F.expr(f"ltrim({line}) NOT IN ('', chr(13))")


def _split_fields_sql(text: str) -> str:
    quote_aware_split = f"regexp_extract_all(concat(',', {text}), {_FIELD_PATTERN})"
    return f"""IF(contains({text}, '"'), {quote_aware_split}, split({text}, ','))"""


def split_fields(text: str) -> Column:
    """Split a line into its comma-separated fields, preserving quotes."""
    return F.expr(_split_fields_sql(text))


def _unquote_sql(field: str) -> str:
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return (
        f"""IF(startswith({field}, '"') AND {field} LIKE '"%"', {unquoted}, {field})"""
    )


def unquote(field: str) -> Column:
    return F.expr(_unquote_sql(field))


def parse_header(text: str) -> Column:
    """Parse a header line into unquoted column names."""
    return F.expr(
        f"transform({_split_fields_sql(text)}, field -> {_unquote_sql('field')})"
    )


def parse_integer(text: str) -> Column:
    """Parse a 64-bit integer, returning null if invalid."""
    return F.expr(
        f"IF({text} RLIKE {INTEGER_PATTERN}, try_cast({text} AS bigint), NULL)"
    )


def parse_number(text: str) -> Column:
    """Parse a decimal string to the nearest double, returning null if invalid."""
    return F.expr(
        f"IF({text} RLIKE {DECIMAL_PATTERN}, try_cast({text} AS double), NULL)"
    )


def null_if_out_of_range(text: str, number: str) -> Column:
    """Return ``number``, the ``parse_number`` result for ``text``, if the text is within ``MAX_AMOUNT``, else null."""
    magnitude = f"abs({number})"
    exact_range_check = f"abs(try_cast({text} AS decimal(38,25))) <= CAST({MAX_AMOUNT} AS decimal(38,25))"
    return F.expr(
        f"IF(IF({magnitude} = {MAX_AMOUNT}, {exact_range_check}, {magnitude} < {MAX_AMOUNT}), {number}, NULL)"
    )


def parse_cents(text: str, amount: str) -> Column:
    """Round ``text`` half-up to cents, given its ``amount`` from ``null_if_out_of_range``.

    Only long strings need decimal parsing.
    """
    needs_decimal = F.expr(
        f"length({text}) > {_DOUBLE_DIGITS} AND abs({amount}) >= 1e-3"
    )
    return F.when(
        needs_decimal, F.expr(f"bigint(try_cast({text} AS decimal(18,2)) * 100)")
    ).otherwise(to_cents(amount))
