"""Strict CSV field parsing and numeric type inference. Whitespace is never trimmed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers prevent backtracking, so matching is linear in the field length.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = (
    r"\A(?:NaN|[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\z"
)

# Ordered from narrowest to widest: each type can hold every value of the preceding ones.
TYPES_BY_WIDTH = ("int", "bigint", "double", "string")


def unquote(field: Column) -> Column:
    """Strip the field's enclosing double quotes, if any."""
    return when(field.like('"%"'), field.substr(lit(2), length(field) - 2)).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quoted commas and unescaping doubled quotes."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    unquoted_fields = transform(
        raw_fields, lambda field: replace(unquote(field), lit('""'), lit('"'))
    )
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def to_bigint(field: Column) -> Column:
    """Parse the field as a 64-bit integer, returning null if it is not one."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def is_number(field: Column) -> Column:
    """Check whether the field is NaN or digits with an optional sign, point and exponent."""
    return field.rlike(_NUMBER_PATTERN)


def infer_type_index(field: Column) -> Column:
    """Return the index in ``TYPES_BY_WIDTH`` of the narrowest type that can hold the field."""
    return (
        when(~is_number(field), TYPES_BY_WIDTH.index("string"))
        .when(to_bigint(field).isNull(), TYPES_BY_WIDTH.index("double"))
        .when(
            to_bigint(field).between(-(2**31), 2**31 - 1), TYPES_BY_WIDTH.index("int")
        )
        .otherwise(TYPES_BY_WIDTH.index("bigint"))
    )
