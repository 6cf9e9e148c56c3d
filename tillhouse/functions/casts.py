"""Safe casts for raw string columns. Unparseable values become null instead of failing the job.

`try_cast` throws and catches an exception for each invalid value, which is far more expensive than
parsing a valid one. Values are therefore checked with a regex first, unless they pass a cheaper
fast-path check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing ASCII whitespace and control characters are ignored.
_PADDING_PATTERN = r"[\x00-\x20\x7f]*+"
_INTEGER_PATTERN = rf"\A{_PADDING_PATTERN}[-+]?\d++{_PADDING_PATTERN}\z"
_DATE_PATTERN = rf"(?s)\A{_PADDING_PATTERN}(?!0000)\d{{4}}(?:-\d\d?(?:-\d\d?(?:[ T].*+)?)?)?{_PADDING_PATTERN}\z"


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an optionally signed integer. Return null for decimals and out-of-range values."""
    is_single_digit = (F.octet_length(text) == 1) & text.between("0", "9")
    return F.when(
        is_single_digit | text.rlike(_INTEGER_PATTERN), text.try_cast(data_type)
    )


def parse_date(text: Column) -> Column:
    """Parse yyyy, yyyy-m or yyyy-m-d. A full date may be followed by a space or T and a time.

    A plain Spark cast would also accept signed, zero and seven-digit years, which warehouses
    cannot store.
    """
    starts_with_year = text.substr(1, 1).between("1", "9") & (F.instr(text, "-") == 5)
    return F.when(starts_with_year | text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse(text: Column, data_type: str) -> Column:
    """Cast a string column to a warehouse type: `string`, `date`, `int` or `bigint`."""
    if data_type == "string":
        return text
    return parse_date(text) if data_type == "date" else parse_integer(text, data_type)
