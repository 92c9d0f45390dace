"""Parse CSV text into records and fields using built-in string functions.

Spark's CSV reader applies one header to a whole folder and cannot distinguish missing fields from
empty ones. Ingestion needs per-file headers and that distinction, and deliveries may arrive as table
rows instead of files.

A quote opens a quoted field only at the start of the field. Anywhere else outside quotes it is a
literal character, as in ``my 5" phone``. The patterns use possessive quantifiers, so they match in
linear time and constant stack depth.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.sqltext import ident

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_OPENING_QUOTE = r'(?<![^,\n])"'
_BARE_QUOTE = r'(?<=[^,\n])"'
_BARE_CARRIAGE_RETURN = r"\r(?!\n|\z)"

_LINE = rf"(?:[^\r\n]++|{_BARE_CARRIAGE_RETURN})++"
_RECORD = rf'(?:[^"\r\n]++|{_OPENING_QUOTE}{_QUOTED_CONTENT}"?|{_BARE_QUOTE}|{_BARE_CARRIAGE_RETURN})++'
_FIELD_AND_COMMA = rf'((?:"{_QUOTED_CONTENT}")?+[^,]*+),'
_BALANCED_QUOTES = rf'(?:[^"]++|{_OPENING_QUOTE}{_QUOTED_CONTENT}"|{_BARE_QUOTE})*+'
_WELL_FORMED_FIELD = r'(?:"(?:[^"\r\x00]++|"")*+"|[^",\r\x00]*+)'


def split_records(column: str) -> Column:
    """Split file contents into records, header first, dropping empty lines and any byte order mark."""
    return _extract_all_matches(column, _RECORD)


def split_lines(column: str) -> Column:
    """Like :func:`split_records`, but split on every line break, including those inside quotes."""
    return _extract_all_matches(column, _LINE)


def split_fields(column: str) -> Column:
    """Split a record into fields, preserving their quotes."""
    record = ident(column)
    quote_aware_split = (
        f"regexp_extract_all(concat({record}, ','), r'{_FIELD_AND_COMMA}', 1)"
    )
    return F.expr(
        f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""
    )


def unquote_sql(field: str) -> str:
    """Build SQL that strips a field's outer quotes, unescapes doubled quotes and appends any trailing text."""
    inner, suffix = (
        rf"""regexp_extract({field}, r'(?s)\A"({_QUOTED_CONTENT})"?(.*)', {group})"""
        for group in (1, 2)
    )
    return f"""CASE WHEN NOT startswith({field}, '"') THEN {field}
                    WHEN locate('"', {field}, 2) = length({field}) THEN substring({field}, 2, length({field}) - 2)
                    ELSE concat(replace({inner}, '""', '"'), {suffix}) END"""


def ends_in_quotes(text: Column, starts_in_quotes: bool = False) -> Column:
    """Check whether a quoted field is still open at the end of a line or record."""
    closed = (
        rf'\A{_QUOTED_CONTENT}"{_BALANCED_QUOTES}\z'
        if starts_in_quotes
        else rf"\A{_BALANCED_QUOTES}\z"
    )
    return F.when(text.contains('"'), ~text.rlike(closed)).otherwise(starts_in_quotes)


def is_well_formed(line: Column) -> Column:
    """Check whether a line is empty or a single complete record that all CSV readers parse the same way."""
    return line.rlike(
        rf"\A(?:(?![\x00- ]*+\z){_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+)?+\r?\z"
    )


def _extract_all_matches(column: str, pattern: str) -> Column:
    body = ident(column)
    text = f"IF(startswith({body}, '{_BYTE_ORDER_MARK}'), substring({body}, 2), {body})"
    return F.expr(f"regexp_extract_all({text}, r'{pattern}', 0)")
