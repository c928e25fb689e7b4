"""Split CSV lines into fields and parse fields strictly, as column expressions.

Landed files arrive as lines of text.  These expressions turn a line into an
array of fields with standard CSV quoting (a field in double quotes may hold
commas, and a doubled quote inside stands for one quote), and parse text fields
into typed values, giving null where a field does not fit its type.  They run
inside the JVM, so parsing stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One field: a quoted field that ends at a comma or the line's end, or any run
# of characters up to the next comma.  Each field starts at the line's start or
# right after a comma.  The quantifiers keep what they took, so a long field
# costs the regex engine no stack.
_FIELD = r'(?:^|(?<=,))("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'

# Patterns end with \z (the very end of the text): Java's $ would also match
# before a final line terminator.
# A signed run of digits.
_INTEGER = r"^[+-]?[0-9]+\z"
# A decimal number with an optional exponent, or NaN / Infinity.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_SPECIAL = r"^([+-]?Infinity|NaN)\z"


def clean_line(line: Column) -> Column:
    """Remove a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), r"\r\z", "")


def raw_fields(line: Column) -> Column:
    """The line's fields as written, quotes included, in order."""
    return F.when(line == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(line, F.lit(_FIELD), 1)
    )


def unquote(field: Column) -> Column:
    """The value of one raw field: outer quotes removed and doubled quotes undone."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def fields(line: Column) -> Column:
    """The line's field values, in order, with empty fields kept as ''."""
    return F.transform(raw_fields(line), unquote)


def is_int(text: Column, bits: int = 32) -> Column:
    """True when ``text`` is a signed integer that fits in ``bits`` bits."""
    as_long = text.try_cast(T.LongType())
    ok = text.rlike(_INTEGER) & as_long.isNotNull()
    if bits < 64:
        ok = ok & as_long.between(-(1 << (bits - 1)), (1 << (bits - 1)) - 1)
    return ok


def is_double(text: Column) -> Column:
    """True when ``text`` is a decimal number, with optional exponent, or NaN/Infinity."""
    return text.rlike(_DECIMAL) | text.rlike(_SPECIAL)


def fits(text: Column, data_type: T.DataType) -> Column | None:
    """True when ``text`` parses as ``data_type``; None for text columns, which
    accept anything."""
    if isinstance(data_type, T.StringType):
        return None
    if isinstance(data_type, T.IntegerType):
        return is_int(text, 32)
    if isinstance(data_type, T.LongType):
        return is_int(text, 64)
    if isinstance(data_type, T.DoubleType):
        return is_double(text)
    raise ValueError(f"cannot parse CSV text as {data_type.simpleString()}")


def parse_field(text: Column, data_type: T.DataType) -> Column:
    """Parse a field's text as ``data_type``; empty or unparsable text gives null."""
    ok = fits(text, data_type)
    if ok is None:
        return F.when(text != "", text)
    return F.when(ok, text.try_cast(data_type))
