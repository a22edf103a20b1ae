"""Column expressions for rounding, comparing and parsing numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that are safe to cast to a number: digits with an optional sign, fraction and padding.
PLAIN_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
# A decimal number in any common notation, including ".8", "8." and "8e-1".
DECIMAL_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def round_to_long(value: Column) -> Column:
    """Round to the nearest bigint using half-even rounding. A plain cast would truncate."""
    return F.rint(value).cast("bigint")


def round_to_cents(amount: Column) -> Column:
    """Round to cents, for comparing floating-point sums that vary with summation order."""
    return F.round(amount, 2)


def round_fraction(fraction: Column) -> Column:
    """Round off floating-point error so that 0.4 - 0.3 does not exceed 0.1."""
    return F.round(fraction, 12)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def parse_number(text: Column, pattern: str = PLAIN_NUMBER_PATTERN) -> Column:
    """Parse ``text`` as a double, or return null. A plain cast would also accept "NaN" and "1d"."""
    return F.when(text.rlike(pattern), text.try_cast("double"))
