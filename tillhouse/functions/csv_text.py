"""Column expressions for validating and parsing the contents of a CSV file.

The dialect matches a database export: records end with LF or CRLF, and fields containing a quote,
comma or line break are enclosed in quotes, with embedded quotes doubled. Spark's CSV reader
silently repairs malformed quoting and applies one header to all files, so it can neither validate
files nor read a dump whose files have different column orders.

The patterns use possessive quantifiers, so matching takes linear time and constant stack space
regardless of file size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_LINE_END_PATTERN = r"\r?\n"


def ensure_trailing_newline(content: Column) -> Column:
    """Append a trailing newline if missing, as the other functions in this module require one.

    Appends CRLF rather than LF so that a trailing bare CR is still detected as malformed.
    """
    return F.when(content.endswith("\n"), content).otherwise(
        F.concat(content, F.lit("\r\n"))
    )


def is_well_quoted(content: Column) -> Column:
    """Check whether the entire content consists of correctly quoted records."""
    return content.rlike(rf"\A(?:{_RECORD_PATTERN}{_LINE_END_PATTERN})*+\z")


def extract_header(content: Column) -> Column:
    """Return the first record without its line terminator."""
    return F.regexp_extract(content, rf"\A{_RECORD_PATTERN}", 0)


def split_records(content: Column) -> Column:
    """Split correctly quoted CSV into records, header first, without line terminators."""
    return F.regexp_extract_all(
        content, F.lit(rf"\G({_RECORD_PATTERN}){_LINE_END_PATTERN}"), 1
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def extract_delimiters(content: Column) -> Column:
    """Return only the delimiters of correctly quoted CSV: each record's commas and one LF."""
    return F.regexp_replace(content, r'(?:"[^"]*+"|[^",\n]++)++', "")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
