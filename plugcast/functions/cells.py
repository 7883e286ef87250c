"""Parse typed values from raw string cells. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    expr,
    lit,
    make_dt_interval,
    regexp_replace,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    unhex,
    when,
)

# Strings that spreadsheets and export tools write for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Characters with the Unicode White_Space property.
WHITESPACE_CHARS = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

DECIMAL_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
MONTH_FIRST_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(T00:00:00\.000)?\z"
TIME_PATTERN = r"^\d{1,3}:[0-5]\d:[0-5]\d(\.\d{1,6})?\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def null_if_missing(name: str) -> Column:
    """Replace `NULL_MARKERS` in a column with null, leaving other values unchanged."""
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return expr(f"CASE WHEN {quoted(name)} NOT IN ({markers}) THEN {quoted(name)} END")


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` alone would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. The regex rejects strings that a plain cast would accept, such as `1d`."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_date(text: Column) -> Column:
    """Parse a valid date in month/day/year or year-month-day format."""
    year_first = regexp_replace(text, MONTH_FIRST_DATE_PATTERN, "$3-$1-$2")
    return (
        when(text.rlike(MONTH_FIRST_DATE_PATTERN), year_first)
        .when(text.rlike(ISO_DATE_PATTERN), text)
        .try_cast("date")
    )


def parse_time_offset(text: Column) -> Column:
    """Parse `H:mm:ss` as an interval since midnight. The hours may exceed 23."""
    hours = substring_index(text, ":", 1).try_cast("int")
    minutes = substring(substring_index(text, ":", -2), 1, 2).try_cast("int")
    seconds = substring_index(text, ":", -1).try_cast("decimal(18,6)")
    return when(
        text.rlike(TIME_PATTERN), make_dt_interval(lit(0), hours, minutes, seconds)
    )


def digest(*cols: str) -> Column:
    """Compute a 32-byte SHA-256 hash of the names and values of the given columns."""
    return unhex(sha2(to_json(struct(*cols)), 256))
