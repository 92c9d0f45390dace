"""Number parsing, exact rounding and statistics that return null when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.sqltext import ident

_DECIMAL_NUMBER = r"\A\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"


def parse_number(column: str) -> Column:
    """Parse decimal or scientific notation. Values like ``13.5%``, ``$12,000`` and ``36d`` return null."""
    text = ident(column)
    return F.expr(
        f"IF({text} RLIKE r'{_DECIMAL_NUMBER}', try_cast({text} AS DOUBLE), NULL)"
    )


def fixed_point_sql(column: str, precision: int, scale: int) -> str:
    """Build SQL for a number's unscaled integer value at the given decimal precision and scale.

    Rounding is half-up, and overflow returns null. Casting a double to a decimal goes through a
    string, so doubles that need no rounding (nearly all of them) take a fast path.
    """
    value, factor = ident(column), 10**scale
    fits_exactly = f"abs({value}) < 1e{precision - scale} AND rint({value} * {factor}) / {factor} = {value}"
    rounded = f"bigint(try_cast({value} AS DECIMAL({precision},{scale})) * {factor})"
    return f"IF(typeof({value}) = 'double' AND {fits_exactly}, bigint(rint({value} * {factor})), {rounded})"


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0 or null."""
    operands = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(*(operand.cast("double") for operand in operands))


def rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for a quotient rounded to ``scale`` decimal places, with ties rounded away from zero.

    The operands must be integers or decimals with a scale of at most 3, and the denominator must be
    non-negative. Integer division keeps the result exact, whereas floating-point or decimal division
    would round twice. The result is null if the denominator is 0 or null.
    """
    dividend = f"CAST(abs({numerator}) AS DECIMAL(29,3))"
    divisor = f"CAST(nullif({denominator}, 0) AS DECIMAL(29,3))"
    unscaled = f"(({2 * 10**scale} * {dividend} + {divisor}) DIV (2 * {divisor}))"
    return f"(IF({numerator} < 0, -1, 1) * {unscaled} / {10**scale}D)"


def rounded_ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Divide two columns, rounding as in :func:`rounded_ratio_sql`."""
    return F.expr(rounded_ratio_sql(ident(numerator), ident(denominator), scale))


def rounded_percentage(count: str, total: str) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half-even to two decimal places."""
    quotient = f"try_divide(CAST(100 * {ident(count)} AS DECIMAL(18)), CAST({ident(total)} AS DECIMAL(19)))"
    return F.expr(f"double(bround({quotient}, 2))")


def exact_mean(column: str) -> Column:
    """Average a column of doubles using their decimal representations.

    The result is independent of row order, and rounding ties such as 1.4175 are preserved so they
    round correctly downstream. Falls back to averaging doubles if any value is too large for the decimal type.
    """
    value = ident(column)
    decimal_mean = f"double(avg(try_cast({value} AS DECIMAL(28,20))))"
    return F.expr(f"IF(max(abs({value})) < 1e8, {decimal_mean}, avg({value}))")


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant."""
    both_not_null = f"{ident(x)} IS NOT NULL AND {ident(y)} IS NOT NULL"
    a, b = (f"IF({both_not_null}, double({ident(column)}), NULL)" for column in (x, y))
    coefficient = f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
    return F.expr(
        f"IF(min({a}) < max({a}) AND min({b}) < max({b}), {coefficient}, NULL)"
    )
