"""Missing value detection and labelling for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.sqltext import ident, literal, literals

# Strings that the sources use for missing values. Matching is case- and whitespace-sensitive.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

UNKNOWN = "Unknown"


def text_or_null(column: str) -> Column:
    """Replace strings that exactly match a null token with null."""
    text = ident(column)
    return F.expr(f"IF({text} IN ({literals(NULL_TOKENS)}), NULL, {text})")


def finite_or_null(column: str) -> Column:
    """Replace infinite and NaN values with null. Relies on Spark ordering NaN above infinity."""
    number = ident(column)
    return F.expr(f"IF(abs({number}) < double('inf'), {number}, NULL)")


def coalesce_unknown_sql(column: str) -> str:
    """Build SQL that replaces null with ``Unknown``, merging it with any existing ``Unknown`` labels."""
    return f"coalesce({ident(column)}, {literal(UNKNOWN)})"
