"""Strict date parsing and calendar arithmetic."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.sqltext import ident, literals


class DateFormat(NamedTuple):
    """A date format, defined by a SQL predicate that matches ``{text}`` and SQL that converts it to ISO."""

    shape: str
    as_iso: str


# Casting to DATE validates digits and calendar dates, so the common formats need no regex. Their predicates
# only reject what the cast would accept: signs, padding, single-digit components and a trailing time.
_STARTS_WITH_YEAR = "instr({text}, '-') = 5 AND {text} >= '0001'"
_MONTH_NAMES = "jan-,feb-,mar-,apr-,may-,jun-,jul-,aug-,sep-,oct-,nov-,dec-"

# 2018-01-31
ISO_DAY = DateFormat(
    f"""octet_length({{text}}) = 10 AND {_STARTS_WITH_YEAR}
        AND substring({{text}}, 8) IN ({literals(f"-{day:02d}" for day in range(1, 32))})""",
    "{text}",
)

# 2018-01
ISO_MONTH = DateFormat(
    f"octet_length({{text}}) = 7 AND {_STARTS_WITH_YEAR}", "concat({text}, '-01')"
)

# Jan-2018, case-insensitive
NAMED_MONTH = DateFormat(
    "octet_length({text}) = 8 AND instr({text}, '-') = 4 AND NOT endswith({text}, '0000')",
    f"concat(substring({{text}}, 5), '-', find_in_set(lower(left({{text}}, 4)), '{_MONTH_NAMES}'))",
)

# 1/31/2018 or 1/31/18
US_DAY = DateFormat(
    r"octet_length({text}) <= 10 AND contains({text}, '/') AND {text} RLIKE r'\A\d\d?/\d\d?/(?!0000)\d\d(?:\d\d)?\z'",
    """concat(lpad(substring_index({text}, '/', -1), 4, '20'), '-',
              replace(substring_index({text}, '/', 2), '/', '-'))""",
)

DAY_FORMATS = (ISO_DAY, US_DAY)
NUMERIC_MONTH_FORMATS = (ISO_MONTH, ISO_DAY)
ISSUE_MONTH_FORMATS = (NAMED_MONTH, *NUMERIC_MONTH_FORMATS)
ALL_FORMATS = (*DAY_FORMATS, NAMED_MONTH, ISO_MONTH)


def parse_date(column: str, formats: Sequence[DateFormat] = DAY_FORMATS) -> Column:
    """Parse each value using the first matching format.

    Padded text, other formats and invalid calendar dates return null. Years range from 1 to 9999,
    so a table with one row per parsed month has fewer than 120,000 rows regardless of the input.
    The library relies on that bound wherever it broadcasts or sorts a monthly table.
    """
    branches = " ".join(f"WHEN {fmt.shape} THEN {fmt.as_iso}" for fmt in formats)
    return F.expr(f"try_cast(CASE {branches.format(text=ident(column))} END AS DATE)")


def could_be_date(column: str) -> Column:
    """Apply a cheap length check that accepts every date and rejects most other strings."""
    return F.octet_length(F.col(ident(column))).between(
        len("1/2/18"), len("2018-01-02")
    )


def parse_issue_month(
    column: str, formats: Sequence[DateFormat] = ISSUE_MONTH_FORMATS
) -> Column:
    """Parse values like ``Jan-2018``, ``2018-01`` or ``2018-01-15`` to the first day of the month."""
    return month_start(parse_date(column, formats))


def month_start(column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column, "month")


def month_index(column: str) -> Column:
    """Return an index that increases by one per calendar month, for month-based windows."""
    date_sql = ident(column)
    return F.expr(f"year({date_sql}) * 12 + month({date_sql}) - 1")


def quarter_label(column: str) -> Column:
    """Format a date's quarter as a label such as ``2018Q1``, which sorts chronologically."""
    date_sql = ident(column)
    return F.expr(f"concat(lpad(year({date_sql}), 4, '0'), 'Q', quarter({date_sql}))")
