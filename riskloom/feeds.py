"""Raw feed schemas: column names, types and the headers used in source files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property


@dataclass(frozen=True, eq=False)
class Feed:
    """Schema and file metadata for a raw input.

    Attributes:
        name: Name of its table, file or folder in the raw location.
        columns: Spark type of each column, keyed by canonical name.
        spellings: Header aliases for each column, in priority order. Defaults to the canonical name.
        date_column: The event date column. A file is unusable without it.
        download: Glob pattern for the file name used by the publisher.
    """

    name: str
    columns: Mapping[str, str]
    spellings: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    date_column: str | None = None
    download: str | None = None

    def headers(self, column: str) -> tuple[str, ...]:
        """Return the source file headers accepted for a column, in priority order."""
        return self.spellings.get(column, (column,))


LOANS = Feed(
    name="loans",
    columns={
        "issue_month": "string",
        "loan_amount": "double",
        "interest_rate": "double",
        "term": "string",
        "installment": "double",
        "balance": "double",
        "grade": "string",
        "sub_grade": "string",
        "loan_status": "string",
        "loan_purpose": "string",
        "application_type": "string",
        "disbursement_method": "string",
        "state": "string",
        "homeownership": "string",
        "verified_income": "string",
        "emp_length": "double",
        "annual_income": "double",
        "debt_to_income": "double",
        "annual_income_joint": "double",
        "verification_income_joint": "string",
        "debt_to_income_joint": "double",
        "months_since_last_delinqu": "double",
        "months_since_90d_late": "double",
        "num_accounts_120d_past_due": "double",
        "num_historical_failed_to_pay": "double",
        "account_never_delinqu_percent": "double",
    },
    spellings={
        "loan_amount": ("loan_amount", "loan_amnt"),
        "interest_rate": ("interest_rate", "int_rate"),
        "annual_income": ("annual_income", "annual_inc"),
    },
    date_column="issue_month",
    download="loans_*.csv",
)

# The header of each complaint column in the published extracts.
COMPLAINT_HEADERS = {
    "complaint_id": "Complaint ID",
    "date_received": "Date received",
    "product": "Product",
    "sub_product": "Sub-product",
    "issue": "Issue",
    "sub_issue": "Sub-issue",
    "complaint_narrative": "Consumer complaint narrative",
    "company_public_response": "Company public response",
    "company": "Company",
    "state": "State",
    "zip_code": "ZIP code",
    "tags": "Tags",
    "consumer_consent_provided": "Consumer consent provided?",
    "submitted_via": "Submitted via",
    "date_sent_to_company": "Date sent to company",
    "company_response": "Company response to consumer",
    "timely_response": "Timely response?",
    "consumer_disputed": "Consumer disputed?",
}

COMPLAINTS = Feed(
    name="complaints",
    columns=dict.fromkeys(COMPLAINT_HEADERS, "string") | {"complaint_id": "bigint"},
    spellings={column: (header,) for column, header in COMPLAINT_HEADERS.items()},
    date_column="date_received",
    download="complaints-*.csv",
)

COMPLAINT_UPDATES = Feed(
    name="complaint_updates",
    columns={
        "update_id": "bigint",
        "extracted_at": "timestamp_ntz",
        **COMPLAINTS.columns,
    },
    spellings=COMPLAINTS.spellings,
)

_DELIVERED_FILE_COLUMNS = {"file_id": "bigint", "file_name": "string", "body": "string"}
LOAN_FILES = Feed("loan_files", _DELIVERED_FILE_COLUMNS)
COMPLAINT_FILES = Feed("complaint_files", _DELIVERED_FILE_COLUMNS)

MACRO_REVISIONS = Feed(
    name="macro_revisions",
    columns={
        "revision_id": "bigint",
        "released_at": "timestamp_ntz",
        "series_name": "string",
        "observation_date": "string",
        "revised_value": "double",
    },
)

PRODUCT_CROSSWALK = Feed(
    "product_crosswalk", {"product": "string", "loan_purpose": "string"}
)


@dataclass(frozen=True)
class MacroSeries:
    """A macroeconomic time series.

    Attributes:
        name: Short name, as used in revisions.
        code: The publisher's series code, used as the file name and value column header.
        measure: The column that holds its monthly mean in the macro fact table.
    """

    name: str
    code: str
    measure: str

    @property
    def dataset(self) -> str:
        return f"macro_{self.name}"

    @property
    def value_column(self) -> str:
        return self.code.lower()

    @cached_property
    def feed(self) -> Feed:
        return Feed(
            name=self.dataset,
            columns={"observation_date": "string", self.value_column: "double"},
            spellings={self.value_column: (self.code,)},
            date_column="observation_date",
            download=f"{self.code}.csv",
        )


UNEMPLOYMENT = MacroSeries("unrate", "UNRATE", "unemployment_rate")
INFLATION = MacroSeries("cpi", "CPALTT01USM657N", "cpi_inflation_proxy")
POLICY_RATE = MacroSeries("dff", "DFF", "fed_funds_rate_avg")
MACRO_SERIES = (UNEMPLOYMENT, INFLATION, POLICY_RATE)
MACRO_MEASURES = tuple(series.measure for series in MACRO_SERIES)

# The five inputs from which the analytics tables are built.
CORE_FEEDS = (LOANS, COMPLAINTS, *(series.feed for series in MACRO_SERIES))
