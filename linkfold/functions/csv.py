"""Column expressions that parse and format single CSV records with standard double quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
    zip_with,
)

# Matches a comma, an optional quoted part, then anything up to the next comma. Possessive
# quantifiers prevent backtracking and regex stack overflows on very long fields.
_FIELD_PATTERN = r',(?:"([^"]*+(?:""[^"]*+)*+)"?+)?+([^,]*+)'
_NEEDS_QUOTES_PATTERN = '[,"\r\n]'


def split_record(line: Column) -> Column:
    """Split a CSV record with any number of fields into an array of unquoted values."""
    record = concat(lit(","), line)
    quoted, plain = (
        regexp_extract_all(record, lit(_FIELD_PATTERN), group) for group in (1, 2)
    )
    unquoted = zip_with(
        quoted,
        plain,
        lambda inner, rest: concat(replace(inner, lit('""'), lit('"')), rest),
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def join_record(*fields: Column) -> Column:
    """Join fields into a CSV record, writing nulls as empty and quoting only where needed."""
    return concat_ws(",", *(_quote_field(coalesce(field, lit(""))) for field in fields))


def _quote_field(field: Column) -> Column:
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike(_NEEDS_QUOTES_PATTERN), quoted).otherwise(field)


def format_six_decimals(column: str) -> Column:
    """Format a double column in fixed-point notation, correctly rounded to six decimal places.

    ``format_string`` rounds the shortest decimal representation, so it rounds 0.0000005 up even
    though that double is below the midpoint. Such apparent ties are broken using the exact scaling
    error, computed by splitting the fraction into high and low parts that scale losslessly.
    """
    fraction = f"(abs({column}) % 1)"
    scaled = f"({fraction} * 1e6D)"
    high_part = f"(floor({fraction} * {2**38}D) / {2**38}D)"
    error = f"(({high_part} * 1e6D - {scaled}) + ({fraction} - {high_part}) * 1e6D)"
    micros = f"bigint(rint({scaled} + IF({scaled} % 1 = 0.5D, sign({error}) / 4, 0)))"
    return expr(f"""CASE WHEN abs({column}) < 1e18D
                 THEN format_string('%s%d.%06d', IF({column} < 0, '-', ''),
                                    floor(abs({column})) + {micros} DIV 1000000, {micros} % 1000000)
                 WHEN abs({column}) < double('inf') THEN format_string('%.6f', {column})
                 WHEN isnan({column}) THEN 'nan'
                 WHEN {column} > 0 THEN 'inf'
                 WHEN {column} < 0 THEN '-inf' END""")
