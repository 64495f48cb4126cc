"""Expressions for parsing and formatting numeric CSV values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts "NaN", "Infinity", "1d" and hexadecimal notation.
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null if invalid."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_int(text: Column) -> Column:
    """Parse a whole number such as ``2`` or ``2.0`` as a 32-bit integer, returning null if invalid or out of range."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_DECIMAL_PATTERN) & (number == F.rint(number)),
        number.try_cast("int"),
    )


def format_plain_decimal(column: str) -> Column:
    """Format a double column without scientific notation so that it round-trips exactly. NaN becomes null."""
    text = f"string(`{column}`)"
    sign = f"if(`{column}` < 0, '-', '')"
    digits = (
        f"trim(TRAILING '0' FROM translate(substring_index({text}, 'E', 1), '-.', ''))"
    )
    exponent = f"int(substring_index({text}, 'E', -1))"
    return F.expr(f"""CASE WHEN isnan(`{column}`) THEN NULL
                 WHEN NOT contains({text}, 'E') THEN {text}
                 WHEN contains({text}, 'E-') THEN concat({sign}, '0.', repeat('0', -{exponent} - 1), {digits})
                 ELSE concat({sign}, rpad({digits}, {exponent} + 1, '0'), '.',
                             substring({digits}, {exponent} + 2), '0')
            END""")
