"""Column expressions for rounding, ratios and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would also accept "NaN" and Java literals such as "12d" and "0x1p3".
_NUMERIC_TEXT = (
    r"(?i)\A\s*[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:e[+-]?\d+)?|inf(?:inity)?)\s*\z"
)


def number_or_zero(text_col: str) -> Column:
    """Cast a string column to double, defaulting to 0.0 for null or non-numeric values."""
    return F.expr(
        f"coalesce(CASE WHEN {text_col} RLIKE r'{_NUMERIC_TEXT}' THEN try_cast({text_col} AS double) END, 0D)"
    )


def round_half_even(value: Column, decimal_places: int) -> Column:
    """Round half to even at ``decimal_places``, using only double arithmetic.

    ``round`` and ``bround`` convert through a decimal string and break some ties differently.
    """
    scale = float(10**decimal_places)
    return F.rint(value * scale) / scale


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or 0.0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def safe_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``ratio`` rounded to six decimal places, the precision of published rates."""
    return round_half_even(ratio(numerator, denominator), 6)


def to_cents(amount_col: str) -> Column:
    """Cast an amount to a two-place decimal, rounding half away from zero. Return null on overflow."""
    return F.expr(f"try_cast({amount_col} AS decimal(28, 2))")


def sum_of_cents(amount_col: str) -> Column:
    """Round each amount to cents and sum them into a struct that sorts and compares at cent precision.

    The ``total`` field is the sum as a double. It includes amounts that overflow a decimal, summed as doubles.
    """
    decimal_sum = sum_or_zero(to_cents(amount_col))
    overflow_sum = sum_or_zero(
        F.when(to_cents(amount_col).isNull(), F.expr(amount_col))
    )
    return F.struct(
        (decimal_sum.cast("double") + overflow_sum).alias("total"),
        decimal_sum.alias("cents"),
    )


def stable_sum(value_col: str, where: str = "true") -> Column:
    """Sum a double column without partition-dependent floating-point error.

    Only rows matching the SQL predicate ``where`` are included. Values are summed as decimals with scale 12.
    Those that overflow, such as infinities, are summed as doubles and added in. A group with no values returns 0.0.
    """
    decimal_sum = f"sum(CASE WHEN ({where}) AND {value_col} != 0 THEN try_cast({value_col} AS decimal(28, 12)) END)"
    overflow_sum = (
        f"sum(CASE WHEN ({where}) AND abs({value_col}) >= 1e16 THEN {value_col} END)"
    )
    return F.expr(f"coalesce(double({decimal_sum}), 0D) + coalesce({overflow_sum}, 0D)")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
