"""Strict JSON parsing.

Spark's parsers stop after the first value, so they accept ``{"a": 1} junk`` and two records concatenated on
one line. To detect this, the input is wrapped in an array and followed by a random sentinel. Malformed input can
close the array or add elements, but the sentinel is the second element only if the input is exactly one value.
"""

import secrets
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARKER = secrets.token_hex(8)

# Matches Spark's formatting of a JSON number with a fraction or exponent when it is read as a string.
_PRINTED_DOUBLE = r'\A(?:-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\z'
_PADDING = r"\A\+?(-?)0*(?=\d)|\.?0+\z"
_UP_TO_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-(?!\d))*+)'
_NEXT_NUMBER = (
    _UP_TO_NUMBER + r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,\]}])"
)
_FRACTION_AFTER_KEY = r"\s*:\s*-?\d+[.eE]"


def _wrap_with_sentinel(json_col: str) -> str:
    return f"""'[' || {json_col} || ',{{"_end":"{_MARKER}"}}]'"""


def _with_first_item(
    df: DataFrame, output_col: str, array_expr: str, sentinel_expr: str
) -> DataFrame:
    # Parse in a separate projection so it runs once per row, however often the result is referenced.
    parsed_df = df.withColumn(output_col, F.expr(array_expr))
    return parsed_df.withColumn(
        output_col,
        F.expr(
            f"CASE WHEN {sentinel_expr} = '{_MARKER}' THEN get({output_col}, 0) END"
        ),
    )


def with_json_object(
    df: DataFrame,
    output_col: str,
    json_col: str,
    keys: Iterable[str],
    allow_nan: bool = False,
) -> DataFrame:
    """Add ``output_col``, a struct of ``keys`` parsed as strings, or null if ``json_col`` is not a JSON object.

    If ``allow_nan`` is set, the non-standard literals ``NaN`` and ``Infinity`` are accepted as numbers.
    """
    fields_ddl = ", ".join(f"`{key}` string" for key in (*keys, "_end"))
    options = (
        f"map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', '{allow_nan}')"
    )
    array_expr = f"from_json({_wrap_with_sentinel(json_col)}, 'array<struct<{fields_ddl}>>', {options})"
    return _with_first_item(df, output_col, array_expr, f"get({output_col}, 1)._end")


def with_json_value(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Add ``output_col`` with ``json_col`` parsed as a variant, or null if it is not valid JSON."""
    array_expr = (
        f"try_cast(try_parse_json({_wrap_with_sentinel(json_col)}) AS array<variant>)"
    )
    return _with_first_item(
        df,
        output_col,
        array_expr,
        f"try_variant_get(get({output_col}, 1), '$._end', 'string')",
    )


def _without_exponent(number: str) -> str:
    decimal_expr = f"try_cast({number} AS decimal(38, 15))"
    return f"""CASE WHEN {number} ILIKE '%e%' AND double({decimal_expr}) = double({number})
        THEN regexp_replace(to_char({decimal_expr}, 'S{"0" * 23}.{"0" * 15}'), r'{_PADDING}', '$1') ELSE {number} END"""


def quote_json_numbers(json_col: str, numeric_key: str) -> Column:
    """Quote and mark all JSON numbers if any field other than ``numeric_key`` has a fraction or exponent."""
    return F.expr(
        f"""CASE WHEN {json_col} RLIKE r'"(?<!"{numeric_key}"){_FRACTION_AFTER_KEY}'
        THEN regexp_replace({json_col}, r'{_NEXT_NUMBER}', '$1"#{_MARKER}$2"') ELSE {json_col} END"""
    )


def strip_number_markers(field_col: str) -> Column:
    """Remove the markers added by ``quote_json_numbers`` from a string field, preserving numeric precision."""
    return F.expr(
        f"""CASE WHEN {field_col} IS NULL OR NOT contains({field_col}, '#{_MARKER}') THEN {field_col}
        WHEN startswith({field_col}, '#') THEN {_without_exponent(f"substr({field_col}, {len(_MARKER) + 2})")}
        ELSE regexp_replace({field_col}, '"#{_MARKER}([^"]*)"', '$1') END"""
    )


def member_as_text(json_col: str, key: str, field_col: str) -> Column:
    """Return field ``key`` of ``json_col`` as text, preserving the original digits of a number.

    ``field_col`` holds the field already parsed as a string. Spark parses fractional numbers as doubles, turning
    ``12345678.0`` into ``1.2345678E7``. Only rows that may be affected are reparsed, with their numbers quoted.
    Scientific notation is expanded if the number fits in a decimal.
    """
    quoted_json = f"""regexp_replace({json_col}, r'{_NEXT_NUMBER}', '$1"#$2"')"""
    return F.expr(f"""
        CASE WHEN (contains({field_col}, '.') OR endswith({field_col}, '"')) AND {field_col} RLIKE r'{_PRINTED_DOUBLE}'
            THEN transform(array(from_json({quoted_json}, '`{key}` string').`{key}`), own -> CASE
                WHEN NOT startswith(own, '#') THEN own
                ELSE {_without_exponent("substr(own, 2)")}
            END)[0]
            ELSE {field_col}
        END""")


def may_have_keys(json_col: str, keys: Collection[str]) -> Column:
    """Return a cheap prefilter that is true whenever the JSON has one of these ASCII keys, even Unicode-escaped."""
    return F.expr(
        " OR ".join(
            f"contains({json_col}, r'{substring}')" for substring in (*keys, r"\u00")
        )
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    first_char = F.substring(F.to_json(value), 1, 1)
    return (
        F.when(first_char.isNull() | (first_char == "n"), "null")
        .when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def member_as_json(json_col: str, key: str, field_col: str) -> Column:
    """Return field ``key`` of ``json_col`` serialized as JSON.

    ``field_col`` holds the field parsed as a string, which is already valid JSON for every type except strings.
    The object is reparsed with type information only when the original value may have been a string.
    """
    return F.expr(rf"""
        CASE
            WHEN {field_col} IS NULL THEN NULL
            WHEN contains({json_col}, '\\') OR contains({json_col}, '"' || {field_col} || '"')
                THEN to_json(from_json({json_col}, '{key} variant').{key})
            ELSE {field_col}
        END""")


def is_truthy(json_text: Column) -> Column:
    """Check whether a JSON value is anything other than false, zero or empty. Null input returns null."""
    return ~json_text.isin("false", "0", "0.0", "-0.0", '""', "[]", "{}")


def is_blank(line: Column) -> Column:
    """Check whether a line contains only spaces and tabs, ignoring the carriage return of a CRLF line ending."""
    return line.rlike(r"\A[ \t]*\r?\z")
