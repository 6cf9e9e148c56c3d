"""Column expressions for parsing JSON response bodies from the out-of-stock service.

Spark's JSON parser stops after the first value and ignores trailing content. To validate the
entire body, it is wrapped in an array and followed by a sentinel derived from its checksum.
The sentinel is parsed as the second and final element only if the body is exactly one valid
JSON value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_SCHEMA = "product_id string, date string"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE_PATTERN = r"[ \t\r\n]"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_STRING_OR_WHITESPACE_PATTERN = rf"({_STRING_PATTERN})|{_WHITESPACE_PATTERN}++"
_EXPONENT_PATTERN = r"[eE][-+]?\d++"
# Captures the text since the previous match, then a number that the parser would reformat.
_REFORMATTED_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|(?!-0)-?\d++(?![.eE]))*+)'
    rf"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:{_EXPONENT_PATTERN})?+)(?!{_WHITESPACE_PATTERN}*+:)"
)
# Prefix for those numbers once quoted. The value is arbitrary to avoid collisions with real data.
_NUMBER_TAG = "number-7c1f5e0b93d84a26:"


def is_valid_json(body: Column) -> Column:
    """Check whether the body is exactly one JSON value. Never returns null."""
    wrapped_json = F.concat(
        F.lit("["), body, F.lit(',"'), _compute_checksum(body), F.lit('"]')
    )
    is_valid = _evaluate_once(
        F.from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS),
        lambda parsed: (F.size(parsed) == 2)
        & (F.get(parsed, 1) == _compute_checksum(body)),
    )
    return F.coalesce(is_valid, F.lit(False))


def is_empty_array(body: Column) -> Column:
    """Check whether the body is `[]`, ignoring whitespace."""
    return body.rlike(
        rf"\A{_WHITESPACE_PATTERN}*+\[{_WHITESPACE_PATTERN}*+]{_WHITESPACE_PATTERN}*+\z"
    )


def minify_json(valid_body: Column) -> Column:
    """Remove the whitespace between JSON tokens."""
    return F.regexp_replace(valid_body, _STRING_OR_WHITESPACE_PATTERN, "$1")


def records(body: Column) -> Column:
    """Parse the body into a non-null array of (product_id, date) structs with string fields.

    The body must be a single object or an array containing only objects. Objects in which both
    fields are missing or null are dropped. Non-string values are returned as minified JSON with
    their original number formatting.
    """
    # Quote numbers so the parser does not reformat them, e.g. 12345678.5 as 1.23456785E7.
    tagged_json = F.regexp_replace(
        body, _REFORMATTED_NUMBER_PATTERN, f'$1"{_NUMBER_TAG}$2"'
    )
    is_object = body.rlike(rf"\A{_WHITESPACE_PATTERN}*+\{{")
    array_json = F.when(
        is_object, F.concat(F.lit("["), tagged_json, F.lit("]"))
    ).otherwise(tagged_json)
    wrapped_json = F.concat(
        F.lit("["),
        array_json,
        F.lit(',[{"date":"'),
        _compute_checksum(body),
        F.lit('"}]]'),
    )

    def extract_records(parsed: Column) -> Column:
        objects = F.get(parsed, 0)
        is_valid = (
            (F.size(parsed) == 2)
            & (F.get(F.get(parsed, 1), 0)["date"] == _compute_checksum(body))
            & ((F.size(objects) == 1) | ~is_object)
            & F.forall(objects, lambda item: item.isNotNull())
        )
        non_empty_records = F.filter(
            objects, lambda item: item.product_id.isNotNull() | item.date.isNotNull()
        )
        return F.when(
            is_valid, F.transform(non_empty_records, _strip_number_tags)
        ).otherwise(F.array())

    return _evaluate_once(
        F.from_json(
            wrapped_json, f"array<array<struct<{RECORD_SCHEMA}>>>", _STRICT_JSON_OPTIONS
        ),
        extract_records,
    )


def _strip_number_tags(record: Column) -> Column:
    def strip_tags(text: Column) -> Column:
        untagged = F.regexp_replace(text, f'"?{_NUMBER_TAG}([^"]*+)"?', "$1")
        return F.when(text.contains(_NUMBER_TAG), untagged).otherwise(text)

    return F.struct(
        *[strip_tags(record[name]).alias(name) for name in ("product_id", "date")]
    )


def _compute_checksum(body: Column) -> Column:
    return F.xxhash64(body).cast("string")


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `expr`, evaluating it once however often it is referenced."""
    return F.get(F.transform(F.array(expr), func), 0)
