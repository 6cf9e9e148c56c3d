"""Test cleaning and type casting rules on individual values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.tables import march
from tillhouse.functions.casts import parse
from tillhouse.operators.cleaning import MissingColumnError, clean, conform
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.keys import deduplicate_by_key
from tillhouse.schema import AISLES, CLIENTS

PARSEABLE_VALUES = {
    "int": {
        "2": 2,
        "+2": 2,
        "02": 2,
        "\t 2\n": 2,
        "-2": -2,
        "0": 0,
        "2147483647": 2**31 - 1,
    },
    "bigint": {"007": 7, "2147483648": 2**31, "-9223372036854775808": -(2**63)},
    "date": {
        "2024": date(2024, 1, 1),
        "2024-3": march(1),
        " 2024-3-5 ": march(5),
        "2024-03-05T23:59:59Z": march(5),
        "2024-03-05 at noon": march(5),
        "0001-01-01": date.min,
    },
}
# Synthetic invalid values.
UNPARSEABLE_VALUES = {
    "int": ["", " ", "2.0", "2.", "1e3", "2 pcs", "2\xa0", "٢", "+", "2147483648"],
    "bigint": ["7.0", "n/a", "9223372036854775808"],
    "date": [
        "",
        "05/03/2024",
        "2024-02-30",
        "2024-03 9:00",
        "0000-01-01",
        "12024-01-01",
        "+2024",
    ],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data_type", PARSEABLE_VALUES)
def test_parse_casts_strings_or_returns_null(spark, data_type, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = PARSEABLE_VALUES[data_type] | dict.fromkeys(
        UNPARSEABLE_VALUES[data_type]
    )
    raw_df = create_literal_df(session, [(text,) for text in expected], "text string")
    assert (
        dict(raw_df.select("text", parse(F.col("text"), data_type)).collect())
        == expected
    )


def test_deduplicates_before_trimming_names(spark):
    names = ["tea", "tea", " tea ", "\ttea", "  ", "", None]
    raw_df = create_literal_df(
        spark, [(1, name) for name in names], "aisle_id bigint, aisle string"
    )
    assert collect_sorted_rows(clean(raw_df, AISLES)) == [
        (1, ""),
        (1, "\ttea"),
        (1, "tea"),
        (1, "tea"),
    ]


def test_extra_columns_are_preserved_and_used_in_deduplication(spark):
    rows = [(" a ", "1", "tea"), (" a ", "1", "tea"), ("b", "1", "tea")]
    raw_df = create_literal_df(
        spark, rows, "`shelf.no` string, aisle_id string, aisle string"
    )
    assert collect_sorted_rows(conform(raw_df, AISLES)) == [
        (" a ", 1, "tea"),
        ("b", 1, "tea"),
    ]


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnError, match="aisles dump lacks aisle$"):
        clean(create_literal_df(spark, [(1,)], "aisle_id bigint"), AISLES)


def test_deduplicate_by_key_keeps_first_row_in_sort_order(spark):
    rows = [
        (1, "ann", 1),
        (1, "Bo", None),
        (1, "Bo", 10),
        (1, "Bo", 9),
        (None, "Al", 1),
    ]
    clients_df = create_literal_df(
        spark, rows, "id bigint, fullname string, location_area_id bigint"
    )
    assert collect_sorted_rows(deduplicate_by_key(clients_df, CLIENTS)) == [
        (1, "Bo", 9)
    ]
