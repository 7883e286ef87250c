"""Split CSV documents stored in a string column, since `from_csv` only parses a single record."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    transform,
    when,
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\A\x{{FEFF}}|\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_records(document: Column) -> Column:
    """Split a document into records, including the header. Empty lines and a byte-order mark are skipped."""
    return regexp_extract_all(coalesce(document, lit("")), lit(_RECORD_PATTERN), 0)


def extract_first_record(document: Column) -> Column:
    """Return the first record that `split_records` would produce, or null, without scanning the rest."""
    return regexp_substr(document, lit(_RECORD_PATTERN))


def split_fields(record: Column) -> Column:
    """Split a record into fields, unquoting them and preserving whitespace."""

    def unquote(field: Column) -> Column:
        stripped = regexp_replace(field, f'^"({_QUOTED_CONTENT_PATTERN})"', "$1")
        return when(
            field.startswith('"'), replace(stripped, lit('""'), lit('"'))
        ).otherwise(field)

    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1),
        unquote,
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field, meaning that its record continues on the next line."""
    return regexp_count(line, lit('"')) % 2 == 1
