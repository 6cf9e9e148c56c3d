"""JSON and CSV parsing matches Python's standard library parsers.

The response bodies and files are synthetic, and many are deliberately malformed.
"""

import csv
import io
import json
import random

from pyspark.sql import functions as F

from tests.comparing import sort_rows, collect_sorted_rows
from tests.tables import march, write_sources
from tillhouse import plans, quality
from tillhouse.functions import csv_text, json_text
from tillhouse.operators.frames import create_literal_df

VALID_BODIES = [
    '[{"product_id": 7, "date": "2024-03-05"},\n {"date": null, "product_id": "8"}, {"n": [{}]}]',
    '{"product_id": -7.50, "date": "a \\"b\\" \\\\"}',
    "[ ]",
]


def generate_corrupted_bodies(count: int) -> list[str]:
    rng, bodies = random.Random(0), []
    for _ in range(count):
        text = rng.choice(VALID_BODIES)
        position = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", *"[]{},:\"' \n0e."])
        bodies.append(
            text[:position] + inserted + text[position + rng.choice([0, 1, 1, 99]) :]
        )
    return bodies


def parse_expected_records(body: str) -> list[tuple] | None:
    try:
        value = json.loads(body, parse_int=str, parse_float=str)
    except ValueError:
        return None
    items = value if isinstance(value, list) else [value]
    if not all(isinstance(item, dict) for item in items):
        return []
    records = [(item.get("product_id"), item.get("date")) for item in items]
    return [record for record in records if record != (None, None)]


def test_json_parsing_matches_standard_library(spark):
    rows = [(text,) for text in VALID_BODIES + generate_corrupted_bodies(3000)]
    body = F.col("body")
    parsed = create_literal_df(spark, rows, "body string").select(
        body,
        json_text.is_valid_json(body),
        json_text.records(body),
        json_text.minify_json(body),
    )
    for text, is_valid, records, minified in parsed.collect():
        expected = parse_expected_records(text)
        assert is_valid == (expected is not None), text
        assert list(map(tuple, records)) == (expected or []), text
        if is_valid:
            assert "\n" not in minified and json.loads(minified) == json.loads(text)


def test_cast_loss_report_matches_stored_values(spark, tmp_path):
    values = [
        '{"date":1.50}',
        "[1.50, 2]",
        "12345678.5",
        "1E+2",
        '"1.50 \\"2.0\\""',
        '["\\u00e9"]',
    ]
    bodies = [f'[{{"n": 1.0, "product_id": {value}}}]' for value in values]
    responses = [
        (response_id, march(1), body) for response_id, body in enumerate(bodies)
    ]
    source_dir = write_sources(tmp_path, {"oos_responses": responses})
    stored = sorted(
        row.product_id for row in plans.api_to_silver(spark, source_dir).collect()
    )
    reported = sorted(
        row.raw_value for row in quality.cast_loss_report(spark, source_dir).collect()
    )
    assert stored == reported
    assert reported == [
        '1.50 "2.0"',
        "12345678.5",
        "1E+2",
        '["é"]',
        "[1.50,2]",
        '{"date":1.50}',
    ]


def test_control_characters_are_preserved_in_bronze_and_silver(spark, tmp_path):
    rng, alphabet = random.Random(0), [*map(chr, range(33)), *'\x7f\x85﻿é,,""\\#ab']
    names = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(5000)]
    clients = [(key, name, 1, march(1)) for key, name in enumerate(names)]
    aisles = [(key, name, march(1)) for key, name in enumerate(names)]
    source_dir = write_sources(
        tmp_path, {"shop_clients": clients, "shop_aisles": aisles}
    )
    for job, trim_chars in ((plans.db_to_bronze, ""), (plans.db_to_silver, " ")):
        expected = [
            (str(key), name.strip(trim_chars)) for key, name in enumerate(names)
        ]
        assert collect_sorted_rows(
            job(spark, source_dir).select("c1", "c2")
        ) == sort_rows(2 * expected)


def test_csv_round_trip_is_lossless(spark):
    rng, records_by_content = random.Random(0), {}
    for _ in range(300):
        num_columns = rng.randint(1, 4)
        records = [
            [
                "".join(rng.choices('aé ,"\r\n\\', k=rng.randint(0, 4)))
                for _ in range(num_columns)
            ]
            for _ in range(rng.randint(1, 5))
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerows(records)
        records_by_content[buffer.getvalue().removesuffix(rng.choice(["", "\r\n"]))] = (
            records
        )
    text = csv_text.ensure_trailing_newline(F.col("content"))
    parsed = create_literal_df(
        spark, [(content,) for content in records_by_content], "content string"
    ).select(
        "content",
        F.when(
            csv_text.is_well_quoted(text),
            F.transform(csv_text.split_records(text), csv_text.split_fields),
        ),
    )
    assert dict(parsed.collect()) == records_by_content


def test_large_csv_is_parsed_without_truncation(spark):
    record = '1,"a ""quoted"",\nname"\n'
    text = F.repeat(F.lit(record), F.col("id").cast("int"))
    result = spark.range(200_000, 200_001).select(
        F.size(csv_text.split_records(text)),
        csv_text.is_well_quoted(text),
        csv_text.is_well_quoted(F.concat(text, F.lit('2,"open\n'))),
    )
    assert tuple(result.first()) == (200_000, True, False)
