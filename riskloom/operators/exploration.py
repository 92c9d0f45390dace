"""Feasibility report that checks whether the raw inputs can support the risk measures."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.feeds import COMPLAINTS, CORE_FEEDS, LOANS, Feed
from riskloom.functions.dates import parse_date
from riskloom.functions.sqltext import ident, literal, literals
from riskloom.operators import profiling
from riskloom.operators.conform import get_existing_columns, union_all
from riskloom.operators.profiling import Tables
from riskloom.operators.quantiles import exact_quantiles
from riskloom.runtime.concurrency import run_concurrently
from riskloom.runtime.scratch import materialize

# Value distributions to report, as dataset -> column -> (include nulls, top-N limit).
_DISTRIBUTIONS = {
    LOANS.name: {
        "loan_status": (True, 10),
        "grade": (False, None),
        "emp_length": (True, None),
    },
    COMPLAINTS.name: {"product": (False, 10)},
}

# Report labels for the interest rate aggregates and quartiles.
_RATE_COLUMN = "interest_rate"
_RATE_AGGREGATES = {
    "count": "count",
    "mean": "avg",
    "std": "stddev_samp",
    "min": "min",
    "max": "max",
}
_RATE_QUARTILES = ("25%", "50%", "75%")

_TOP_MISSING_LIMIT = 15
_PLAIN_NUMBER_FORMAT = "0.0" + "#" * 340


def feasibility_report(tables: Tables) -> DataFrame:
    """Build a report with one row per ``section``, ``dataset`` and ``item``, skipping checks on missing columns.

    Each table is scanned once for all its totals, and at most once more for all its distributions.
    """
    loans = tables[LOANS.name]
    complaints = tables[COMPLAINTS.name]
    totals_tasks = (
        partial(_build_totals_report, tables[feed.name], feed) for feed in CORE_FEEDS
    )
    distribution_reports, *totals_reports = run_concurrently(
        loans.sparkSession,
        partial(_build_loan_distribution_reports, loans),
        *totals_tasks,
    )
    for column in get_existing_columns(complaints, _DISTRIBUTIONS[COMPLAINTS.name]):
        distribution_reports.append(
            _build_distribution_report(
                profiling.count_values(complaints, column), COMPLAINTS.name, column
            )
        )
    return union_all(totals_reports + distribution_reports)


def column_types(tables: Tables) -> DataFrame:
    """Return the name and data type of every column without reading any rows."""

    def describe_schema(df: DataFrame) -> DataFrame:
        values_sql = ", ".join(f"({literals(pair)})" for pair in df.dtypes)
        return df.sparkSession.sql(
            f"SELECT * FROM VALUES {values_sql} AS columns(column_name, data_type)"
        )

    return profiling.union_profiles(
        {name: describe_schema(df) for name, df in tables.items()}
    )


def sample_rows_as_json(tables: Tables, num_rows: int = 3) -> DataFrame:
    """Return the first ``num_rows`` rows of each table as JSON."""
    json_expr = "to_json(struct(*), map('ignoreNullFields', 'false')) AS sample"
    return profiling.union_profiles(
        {
            name: profiling.get_first_rows(df, num_rows).selectExpr(json_expr)
            for name, df in tables.items()
        }
    )


def _report_entry_sql(section: str, item_sql: str, value_sql: str) -> str:
    """Build the SQL struct for one report entry from a section name and item and value expressions."""
    return f"named_struct('section', {literal(section)}, 'item', string({item_sql}), 'value', double({value_sql}))"


def _build_report_rows(
    df: DataFrame, dataset: str, *entries: str, more: str = "array()"
) -> DataFrame:
    entries_df = df.selectExpr(
        f"concat(array({', '.join(entries)}), {more}) AS entries"
    ).selectExpr("inline(entries)")
    return entries_df.selectExpr(
        "section", f"{literal(dataset)} AS dataset", "item", "value"
    )


def _build_totals_report(table: DataFrame, feed: Feed) -> DataFrame:
    entries = [
        _report_entry_sql("shape", "'rows'", "count(*)"),
        _report_entry_sql("shape", "'columns'", str(len(table.columns))),
    ]
    if feed is LOANS:
        if _RATE_COLUMN in table.columns:
            entries += [
                _report_entry_sql(
                    _RATE_COLUMN, literal(item), f"{agg_func}({_RATE_COLUMN})"
                )
                for item, agg_func in _RATE_AGGREGATES.items()
            ]
        return _build_report_rows(
            table, feed.name, *entries, more=_top_missing_columns_sql(table.columns)
        )
    if feed.date_column in table.columns:
        table = table.select(parse_date(feed.date_column).alias("day"))
        entries += [
            _report_entry_sql("first_date", "min(day)", "NULL"),
            _report_entry_sql("last_date", "max(day)", "NULL"),
        ]
    return _build_report_rows(table, feed.name, *entries)


def _top_missing_columns_sql(columns: list[str]) -> str:
    """Build the SQL array of report entries for the columns with the most nulls. Ties sort by name, ascending."""
    counts_sql = ", ".join(
        f"struct(count({ident(c)}) AS n, {literal(c)} AS name, count(*) AS total)"
        for c in columns
    )
    entry_sql = _report_entry_sql(
        "missing_pct", "c.name", "try_divide(100 * (c.total - c.n), c.total)"
    )
    return f"transform(slice(sort_array(array({counts_sql})), 1, {_TOP_MISSING_LIMIT}), c -> {entry_sql})"


def _build_loan_distribution_reports(loans: DataFrame) -> list[DataFrame]:
    """Build all loan distributions in one scan, deriving the interest rate quartiles from the value counts."""
    if not (
        columns := get_existing_columns(
            loans, [*_DISTRIBUTIONS[LOANS.name], _RATE_COLUMN]
        )
    ):
        return []
    when_clauses = " ".join(
        f"WHEN grouping({name}) = 0 THEN {literal(name)}" for name in columns
    )
    grouped = loans.groupingSets([[name] for name in columns], *columns)
    counts = materialize(
        grouped.agg(
            F.expr(f"CASE {when_clauses} END AS counted"), F.count("*").alias("n_rows")
        )
    )

    def build_section(column: str) -> DataFrame:
        value_counts = counts.filter(F.col("counted") == column).selectExpr(
            f"{column} AS label", "n_rows"
        )
        if column != _RATE_COLUMN:
            return _build_distribution_report(value_counts, LOANS.name, column)
        quartiles = zip(
            _RATE_QUARTILES,
            exact_quantiles(value_counts, ["label"], copies="n_rows")["label"],
        )
        entries = (
            _report_entry_sql(_RATE_COLUMN, literal(item), literal(value))
            for item, value in quartiles
        )
        return _build_report_rows(
            loans.sparkSession.range(0, 1, 1, 1), LOANS.name, *entries
        )

    return [build_section(column) for column in columns]


def _build_distribution_report(
    counts: DataFrame, dataset: str, column: str
) -> DataFrame:
    include_nulls, top_n = _DISTRIBUTIONS[dataset][column]
    item_sql = (
        f"format_number(label, '{_PLAIN_NUMBER_FORMAT}')"
        if dict(counts.dtypes)["label"] == "double"
        else "label"
    )
    top_labels = profiling.get_top_labels(
        counts if include_nulls else counts.dropna(), top_n
    )
    return _build_report_rows(
        top_labels, dataset, _report_entry_sql(column, item_sql, "n_rows")
    )
