"""Star schema for the seven analytics tables: columns, warehouse types, keys and access patterns."""

from dataclasses import dataclass

from riskloom.feeds import MACRO_MEASURES

# Maximum length, in characters, that the warehouse accepts for each source string column.
TEXT_LENGTH_LIMITS = {
    "grade": 5,
    "sub_grade": 5,
    "state": 10,
    "term_bucket": 10,
    "term": 20,
    "loan_status": 50,
    "homeownership": 50,
    "verified_income": 50,
    "disbursement_method": 50,
    "application_type": 50,
    "loan_purpose": 100,
    "product": 100,
}

# Widths of the label columns derived by this library, whose values always fit.
DERIVED_LABEL_WIDTHS = {
    "quarter": 6,
    "risk_band": 20,
    "income_band": 20,
    "emp_length_bucket": 20,
}
TEXT_WIDTHS = TEXT_LENGTH_LIMITS | DERIVED_LABEL_WIDTHS

# Precision and scale of each decimal column in the warehouse.
DECIMAL_PRECISION_SCALE = {
    "loan_amount": (14, 2),
    "installment": (14, 2),
    "balance": (14, 2),
    "interest_rate": (6, 3),
    "debt_to_income": (8, 3),
    "unemployment_rate": (6, 3),
    "cpi_inflation_proxy": (10, 4),
    "fed_funds_rate_avg": (6, 3),
}

_OTHER_TYPES = {
    "month_start": "date",
    "issue_month_start": "date",
    "year": "int",
    "month": "int",
    "borrower_segment_id": "int",
    "loan_product_id": "int",
    "complaints_count": "bigint",
    "high_risk_flag": "tinyint",
    "behavioral_risk_flag": "tinyint",
}


def get_warehouse_type(column: str) -> str:
    """Return a column's SQL type in the warehouse."""
    if column in TEXT_WIDTHS:
        return f"varchar({TEXT_WIDTHS[column]})"
    if column in DECIMAL_PRECISION_SCALE:
        precision, scale = DECIMAL_PRECISION_SCALE[column]
        return f"decimal({precision},{scale})"
    return _OTHER_TYPES[column]


def get_analytics_type(column: str) -> str:
    """Return a column's type in the analytics layer, before length limits or rounding are applied."""
    if column in TEXT_WIDTHS:
        return "string"
    return "double" if column in DECIMAL_PRECISION_SCALE else _OTHER_TYPES[column]


@dataclass(frozen=True)
class TableSpec:
    """The definition of an analytics table.

    Attributes:
        name: Table name in the analytics layer and the warehouse.
        columns: Column names, in schema order.
        key: Primary key columns, if any.
        month_column: Date column that holds each row's month, if any.
        filter_columns: Columns that reports filter on, most frequently used first.
    """

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...] = ()
    month_column: str | None = None
    filter_columns: tuple[str, ...] = ()

    @property
    def attributes(self) -> tuple[str, ...]:
        """The non-key columns."""
        return tuple(column for column in self.columns if column not in self.key)

    @property
    def sort_order(self) -> tuple[str, ...]:
        """The sort order within a file that maximises Parquet data skipping for common filters."""
        return (
            (self.month_column, *self.filter_columns) if self.month_column else self.key
        )

    @property
    def layer_types(self) -> dict[str, str]:
        """The type of each column in the analytics layer."""
        return {column: get_analytics_type(column) for column in self.columns}


DIM_TIME = TableSpec(
    name="dim_time",
    columns=("month_start", "year", "month", "quarter"),
    key=("month_start",),
    month_column="month_start",
)

DIM_BORROWER_SEGMENT = TableSpec(
    name="dim_borrower_segment",
    columns=(
        "borrower_segment_id",
        "homeownership",
        "verified_income",
        "income_band",
        "emp_length_bucket",
        "state",
    ),
    key=("borrower_segment_id",),
)

DIM_LOAN_PRODUCT = TableSpec(
    name="dim_loan_product",
    columns=(
        "loan_product_id",
        "loan_purpose",
        "term",
        "term_bucket",
        "grade",
        "sub_grade",
        "disbursement_method",
        "application_type",
    ),
    key=("loan_product_id",),
)

FACT_LOANS = TableSpec(
    name="fact_loans",
    columns=(
        "issue_month_start",
        "loan_amount",
        "interest_rate",
        "installment",
        "balance",
        "loan_status",
        "high_risk_flag",
        "behavioral_risk_flag",
        "risk_band",
        "income_band",
        "emp_length_bucket",
        "term",
        "term_bucket",
        "loan_purpose",
        "grade",
        "sub_grade",
        "homeownership",
        "verified_income",
        "debt_to_income",
        *MACRO_MEASURES,
    ),
    month_column="issue_month_start",
    filter_columns=("loan_status", "grade", "loan_purpose"),
)

FACT_MACRO_MONTHLY = TableSpec(
    name="fact_macro_monthly",
    columns=("month_start", *MACRO_MEASURES),
    key=("month_start",),
    month_column="month_start",
)

FACT_COMPLAINTS_MONTHLY = TableSpec(
    name="fact_complaints_monthly",
    columns=("month_start", "complaints_count"),
    key=("month_start",),
    month_column="month_start",
)

FACT_COMPLAINTS_BY_PRODUCT_MONTH = TableSpec(
    name="fact_complaints_by_product_month",
    columns=("month_start", "product", "complaints_count"),
    key=("month_start", "product"),
    month_column="month_start",
    filter_columns=("product",),
)

TABLES = (
    DIM_TIME,
    DIM_BORROWER_SEGMENT,
    DIM_LOAN_PRODUCT,
    FACT_LOANS,
    FACT_MACRO_MONTHLY,
    FACT_COMPLAINTS_MONTHLY,
    FACT_COMPLAINTS_BY_PRODUCT_MONTH,
)
