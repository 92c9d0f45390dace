"""Lazily built, memoised datasets that jobs derive from a single raw source."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.feeds import (
    COMPLAINTS,
    CORE_FEEDS,
    LOANS,
    MACRO_SERIES,
    UNEMPLOYMENT,
    Feed,
    MacroSeries,
)
from riskloom.operators import macro
from riskloom.operators.complaints import (
    clean_complaints,
    count_by_month_and_product,
    count_by_month,
    build_monthly_fact,
    build_product_month_fact,
)
from riskloom.operators.conform import get_existing_columns, require_columns, union_all
from riskloom.operators.dimensions import (
    build_dimension,
    distinct_attribute_sets,
    build_dimension_from_members,
    union_distinct_months,
    with_calendar_parts,
)
from riskloom.operators.loans import (
    MonthWindow,
    clean_loans,
    get_loan_month_window,
    require_any_valid_issue_month,
    detect_month_formats,
    get_unavailable_columns,
    with_income_band,
    with_macro,
)
from riskloom.operators.measures import with_additive_measures
from riskloom.runtime.concurrency import map_concurrently, once, run_concurrently
from riskloom.runtime.scratch import materialize, materialize_as_table
from riskloom.sources.inputs import FILE_ORDER, Source, read_input
from riskloom.star_schema import DIM_BORROWER_SEGMENT, DIM_LOAN_PRODUCT, FACT_LOANS


class ComplaintFacts(NamedTuple):
    monthly: DataFrame
    by_product: DataFrame


class Datasets:
    """Builds analytics tables from raw inputs, with one method named after each table.

    Loans are never cached or shuffled. Cleaning is a cheap projection, so each table reads only
    the raw columns it needs.

    Args:
        one_month_form: Parse all issue months with the most common format instead of detecting it per row.
    """

    def __init__(
        self, spark: SparkSession, source: Source, one_month_form: bool = False
    ) -> None:
        self.spark = spark
        self._source = source
        self._one_month_form = one_month_form

    @once
    def _read(self, feed: Feed) -> DataFrame:
        return read_input(self.spark, self._source, feed, ordered=feed is LOANS)

    def raw(self, feed: Feed) -> DataFrame:
        """Return an input with standardised column names, types and nulls, without further cleaning."""
        df = self._read(feed)
        return df.drop(FILE_ORDER) if FILE_ORDER in df.columns else df

    def raw_tables(self, feeds: Sequence[Feed] = CORE_FEEDS) -> dict[str, DataFrame]:
        """Read standardised inputs concurrently and return them keyed by feed name."""
        return dict(
            zip(
                (feed.name for feed in feeds),
                map_concurrently(self.spark, self.raw, feeds),
            )
        )

    def validate(self) -> None:
        """Raise if any of the five inputs or their required columns is missing, or no issue month is valid."""
        tables = self.raw_tables()
        for feed in CORE_FEEDS:
            require_columns(tables[feed.name], [feed.date_column], feed.name)
        for series in MACRO_SERIES:
            require_columns(
                tables[series.dataset], [series.value_column], series.dataset
            )
        require_any_valid_issue_month(self.loans())

    def numbered_loans(self) -> DataFrame:
        """Return standardised loans with a ``row_id``, derived from file order if the input has none."""
        df = self._read(LOANS)
        return (
            df.withColumnRenamed(FILE_ORDER, "row_id")
            if FILE_ORDER in df.columns
            else df
        )

    @once
    def loans(self) -> DataFrame:
        """Return cleaned loans with all row-level features."""
        loans = self.numbered_loans()
        return (
            clean_loans(loans, detect_month_formats(loans))
            if self._one_month_form
            else clean_loans(loans)
        )

    @once
    def banded_loans(self) -> DataFrame:
        """Return cleaned loans with income bands. Computing the quartiles scans the income column."""
        return with_income_band(self.loans())

    def tallies(self) -> DataFrame:
        """Return cleaned loans with additive measures for aggregation."""
        return with_additive_measures(self.loans())

    def banded_tallies(self) -> DataFrame:
        """Return cleaned loans with income bands and additive measures for aggregation."""
        return with_additive_measures(self.banded_loans())

    def sourced(self, loans: DataFrame) -> DataFrame:
        """Drop the cleaned loan columns whose source columns are missing from the input."""
        unavailable_columns = get_unavailable_columns(self._read(LOANS))
        return loans.drop(*unavailable_columns) if unavailable_columns else loans

    @once
    def loan_months(self) -> DataFrame:
        """Return ``loan_count`` per ``issue_month_start``, including the null group."""
        return materialize(
            self.loans()
            .groupBy("issue_month_start")
            .agg(F.count("*").alias("loan_count"))
        )

    @once
    def loan_window(self) -> MonthWindow:
        """Return the range of loan issue months. Raises ``ValueError`` if no month can be parsed."""
        return get_loan_month_window(self.loan_months())

    def observations(self, series: Sequence[MacroSeries] = MACRO_SERIES) -> DataFrame:
        """Union the observations of the given macro series into one long-format table."""
        tables = self.raw_tables([s.feed for s in series])
        return union_all(
            macro.observations(tables[s.dataset], s.dataset, s.value_column)
            for s in series
        )

    def macro_context(self, series: Sequence[MacroSeries] = MACRO_SERIES) -> DataFrame:
        """Return monthly macro values for joining to loans.

        The join only matches months within the loan date range, so the scan to compute that range is skipped.
        """
        return macro.macro_monthly(self.observations(series), series=series)

    def loans_with_macro(self) -> DataFrame:
        """Return cleaned loans joined to the macro values for their issue month, without income bands."""
        return with_macro(*run_concurrently(self.spark, self.loans, self.macro_context))

    @once
    def complaints(self) -> DataFrame:
        """Return cleaned complaints."""
        return clean_complaints(self.raw(COMPLAINTS))

    @once
    def complaint_facts(self) -> ComplaintFacts:
        """Build the monthly and product-month fact tables from a single scan, for jobs that need both."""
        counts = materialize(count_by_month_and_product(self.complaints()))
        return ComplaintFacts(
            build_monthly_fact(counts), build_product_month_fact(counts)
        )

    @once
    def loans_processed(self) -> DataFrame:
        banded_loans, monthly_macro = run_concurrently(
            self.spark, self.banded_loans, self.fact_macro_monthly
        )
        return self.sourced(with_macro(banded_loans, monthly_macro))

    def fact_loans(self) -> DataFrame:
        processed_loans = self.loans_processed()
        return processed_loans.selectExpr(
            *get_existing_columns(processed_loans, FACT_LOANS.columns)
        )

    @once
    def fact_macro_monthly(self) -> DataFrame:
        observations, month_window = run_concurrently(
            self.spark, self.observations, self.loan_window
        )
        return materialize(macro.macro_monthly(observations, month_window))

    def fact_complaints_monthly(self) -> DataFrame:
        return count_by_month(self.complaints())

    def fact_complaints_by_product_month(self) -> DataFrame:
        return build_product_month_fact(count_by_month_and_product(self.complaints()))

    def dim_borrower_segment(self) -> DataFrame:
        return build_dimension(self.sourced(self.banded_loans()), DIM_BORROWER_SEGMENT)

    def dim_loan_product(self) -> DataFrame:
        return build_dimension(self.sourced(self.loans()), DIM_LOAN_PRODUCT)

    def dim_time(self, complaints_monthly: DataFrame) -> DataFrame:
        issue_months = self.loan_months().selectExpr("issue_month_start AS month_start")
        macro_months = macro.filter_months_in_range(
            macro.with_observation_month(self.observations([UNEMPLOYMENT])),
            issue_months,
        )
        return with_calendar_parts(
            union_distinct_months(
                issue_months, macro_months, complaints_monthly.select("month_start")
            )
        )

    def table_builders(self) -> dict[str, Callable[[], DataFrame]]:
        """Return a builder for each of the seven analytics tables. The builders can run concurrently."""
        return {
            "dim_time": lambda: self.dim_time(self.complaint_facts().monthly),
            "dim_borrower_segment": self.dim_borrower_segment,
            "dim_loan_product": self.dim_loan_product,
            "fact_loans": self.fact_loans,
            "fact_macro_monthly": self.fact_macro_monthly,
            "fact_complaints_monthly": lambda: self.complaint_facts().monthly,
            "fact_complaints_by_product_month": lambda: self.complaint_facts().by_product,
        }

    def unbanded_fact_loans(self) -> DataFrame:
        """Build the loan fact table without income bands, avoiding an upfront scan."""
        loans = self.sourced(self.loans_with_macro())
        return loans.select(*get_existing_columns(loans, FACT_LOANS.columns))

    def analytics_tables(self) -> dict[str, DataFrame]:
        """Return the seven analytics tables keyed by name, failing fast on invalid inputs."""
        self.validate()
        builders = self.table_builders()
        return dict(zip(builders, run_concurrently(self.spark, *builders.values())))


class StagedDatasets(Datasets):
    """Stages cleaned loans in Parquet once for reuse by downstream tables, for jobs that write every table."""

    @once
    def loans_processed(self) -> DataFrame:
        banded_loans, monthly_macro = run_concurrently(
            self.spark, self.banded_loans, self.macro_context
        )
        return materialize_as_table(
            self.sourced(with_macro(banded_loans, monthly_macro))
        )

    @once
    def _members(self) -> list[DataFrame]:
        attribute_sets = (
            ["issue_month_start"],
            DIM_BORROWER_SEGMENT.attributes,
            DIM_LOAN_PRODUCT.attributes,
        )
        return distinct_attribute_sets(self.loans_processed(), *attribute_sets)

    def loan_months(self) -> DataFrame:
        return self._members()[0].drop("first_row_id")

    def dim_borrower_segment(self) -> DataFrame:
        return build_dimension_from_members(self._members()[1], DIM_BORROWER_SEGMENT)

    def dim_loan_product(self) -> DataFrame:
        return build_dimension_from_members(self._members()[2], DIM_LOAN_PRODUCT)
