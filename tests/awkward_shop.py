"""A small shop dataset in which nearly every row is an edge case.

All names, malformed JSON bodies and corrupted CSV files below are synthetic test data.
"""

import random
from datetime import date, timedelta

from tests.tables import build_response_body, march

RUN_DATES = [march(20), march(21), march(23), march(24), march(28)]
EDGE_CASE_IDS = [None, 0, -1, -5, 2**31, 2**63 - 1, -(2**63)]
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        "   ",
        "Ann",
        " Ann",
        "Ann  ",
        "ann",
        "Anna",
        "\tAnn",
        "Ann\xa0",
        "A  nn",
    ),
    *(
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "two\nlines",
        "two\r\nlines",
        "cr\r",
        "\n",
    ),
    *("#1", "\\N", "null", "﻿mark", "nul\x00", "Žëlvi", "ΟΔΟΣ", "￿", "😀", "x" * 5000),
]
EDGE_CASE_QUANTITIES = [
    *(
        None,
        "",
        " ",
        "0",
        "-2",
        "+2",
        "02",
        " 2 ",
        "\t2\n",
        "\x012\x7f",
        "2\xa0",
        "2.0",
        "2.",
    ),
    *(
        "1e3",
        "2 pcs",
        "+",
        "-",
        "٢",
        "0x2",
        "1_0",
        "2147483647",
        "-2147483648",
        "2147483648",
    ),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "n/a",
        "2024",
        "2024-3",
        "2024-3-5",
        " 2024-03-05 ",
        "2024-03-05T10:00",
    ),
    *(
        "2024-03-05 x\ny",
        "2024-03-05x",
        "2024-03 10:00",
        "2024-02-30",
        "2024-13-01",
        "2024-03-",
    ),
    *(
        "05/03/2024",
        "20240305",
        "+2024-03-05",
        "-2024-03-05",
        "12024-03-05",
        "0000-01-01",
    ),
    *(
        "0001-01-01",
        "1582-10-10",
        "1900-01-01",
        "9999-12-31",
        "9999-12-30",
        "9999-12-29",
    ),
]
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        " \n",
        "[]",
        " [\n] ",
        "{}",
        "[{}]",
        "[[]]",
        "null",
        "7",
        '"text"',
        "true",
    ),
    '{"message": "slow down"}',
    "<html>\n<body>down</body></html>",
    '{"product_id": 3, "date": "2024-03-05"}',
    '[\n  {\n    "date": "2024-03-06",\r\n    "product_id": 3\n  }\n]\n',
    '[{"product_id": 3, "date": "2024-03-07"}',
    '[{"product_id": 3, "date": "2024-03-07"}] trailing',
    '[{"product_id": 3, "date": "2024-03-07"}]]',
    '[{"product_id": 3}],[{"product_id": 4}]',
    '{"product_id": 3},{"product_id": 4}',
    '{"product_id": 3}\n{"product_id": 4}',
    "[{'product_id': 3}]",
    '[{"product_id": 03}]',
    '[{"product_id": 3}, 4]',
    '[{"product_id": 3}, null]',
    '[{"product_id": 3}, ""]',
    '[[{"product_id": 3}]]',
    '[{"Product_ID": 3, "DATE": "2024-03-05"}]',
    '{"data": [{"product_id": 3, "date": "2024-03-05"}]}',
    '[{"product_id": null, "date": null}, {"date": ""}, {"product_id": ""}]',
    '[{"product_id": 12345678901.5, "date": 2024}, {"product_id": true, "date": [1, 2]}]',
    '[{"product_id": {"id": 3}, "date": "a \\"b\\" \\\\ c\\n\\u00e9", "note": {"date": 1.50}}]',
    '[{"product\\u005fid": 9223372036854775808, "date": "2024-03-05"}]',
]
_CLIENT_HEADER = "id,fullname,location_area_id"
_ORDER_HEADER = "order_id,product_id,client_id,store_id,quantity,order_date"
EDGE_CASE_FILES = [
    ("clients", None),
    ("clients", ""),
    ("clients", "\n"),
    ("clients", _CLIENT_HEADER),
    ("clients", f"{_CLIENT_HEADER}\r\n1,Ann,2\r\n007, Ann ,2"),
    (
        "clients",
        'location_area_id,"id",fullname\n2,1,Ann\n2,"1","Ann"\n,,\n,3,""\n7.0,n/a,"  "\n',
    ),
    (
        "clients",
        f'{_CLIENT_HEADER},remark\n4,"a,""b""\r\nc\\",5, x \n1,Ann,2,\n1,Ann,2,""""\n',
    ),
    (
        "clients",
        f"{_CLIENT_HEADER},z,load_date,ID\n1,Ann,2,,,\n1,Ann,2,x,y,\n1,Ann,2,y,x,\n",
    ),
    ("clients", f"load_date,z,{_CLIENT_HEADER}\ny,x,1,Ann,2\n"),
    ("clients", f'{_CLIENT_HEADER},"a,b",\n8,Bo,2,1,\n'),
    ("clients", f"{_CLIENT_HEADER}\n1,Ann,2\r"),
    ("clients", f"{_CLIENT_HEADER}\n1,Ann,2\n\n"),
    ("clients", f"{_CLIENT_HEADER}\n1,Ann\n1,Ann,2,3\n"),
    ("clients", f"{_CLIENT_HEADER}\n1,Ann,2,3,4\n\n"),
    ("clients", f'{_CLIENT_HEADER}\n1,"Ann,2\n'),
    ("clients", f'{_CLIENT_HEADER}\n1,A"n"n,2\n'),
    ("clients", f'{_CLIENT_HEADER}\n1,"Ann" ,2\n'),
    ("clients", f'{_CLIENT_HEADER},"id"\n1,Ann,2,1\n'),
    ("clients", "Id, fullname,location_area_id,é,Z\n1,Ann,2,3,4\n"),
    (
        "orders",
        f"{_ORDER_HEADER}\n1,7,1,1,2,2023-12-01\n1,007,1,1,2,2023-12-1\n1,,1,1,2,x\n",
    ),
    (
        "orders",
        f'till,{_ORDER_HEADER}\n T1,1,n/a, 1 ,9223372036854775808,2.5,"2023"\n'
        ",1,7,1,1,2,2023-12-01",
    ),
    ("stores", "store_id,location_area_id,store_type_id\n,,\n"),
    ("Clients", f"{_CLIENT_HEADER}\n"),
    ("suppliers", None),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all ten source tables, keyed by table name."""
    rng = random.Random(seed)

    def random_id(max_id: int) -> int | None:
        return (
            rng.choice(EDGE_CASE_IDS) if rng.random() < 0.12 else rng.randint(1, max_id)
        )

    def random_name() -> str | None:
        return rng.choice(EDGE_CASE_NAMES)

    def random_quantity() -> str | None:
        return (
            str(rng.randint(1, 5))
            if rng.random() < 0.7
            else rng.choice(EDGE_CASE_QUANTITIES)
        )

    def generate_order_lines() -> list[tuple]:
        order_id = random_id(400)
        client_id = random_id(30)
        store_id = random_id(7)
        order_date = str(march(1) + timedelta(rng.randint(-25, 27)))
        return [
            (
                order_id,
                random_id(rng.choice([5, 5, 30])),
                client_id if rng.random() < 0.95 else random_id(30),
                store_id,
                random_quantity(),
                order_date if rng.random() < 0.8 else rng.choice(EDGE_CASE_DATES),
            )
            for _ in range(rng.randint(1, 12))
        ]

    def generate_oos_response(day: date) -> str:
        dates = [day] * 12 + [
            day - timedelta(2),
            day - timedelta(9),
            rng.choice(EDGE_CASE_DATES),
        ]
        product_ids = [
            random_id(6),
            random_id(6),
            random_id(30),
            "2",
            " 2",
            "sku-2",
            2.5,
        ]
        return build_response_body(
            *[(rng.choice(product_ids), rng.choice(dates)) for _ in range(6)]
        )

    rows_by_table = {
        "shop_orders": [line for _ in range(160) for line in generate_order_lines()],
        "shop_clients": [
            (random_id(28), random_name(), random_id(3)) for _ in range(70)
        ],
        "shop_products": [
            (random_id(28), random_name(), random_id(2), random_id(4))
            for _ in range(70)
        ],
        "shop_stores": [(random_id(6), random_id(3), random_id(3)) for _ in range(14)],
        **{
            f"shop_{name}": [(random_id(4), random_name()) for _ in range(12)]
            for name in ("aisles", "departments", "location_areas", "store_types")
        },
    }
    tables = {
        name: _generate_dumps(base_rows, rng)
        for name, base_rows in rows_by_table.items()
    }
    days = [march(day) for day in range(1, 29) if day not in (9, 10, 17)]
    responses = [(day, generate_oos_response(day)) for day in days for _ in range(3)]
    responses += [
        (day, body) for day in (march(8), days[-1]) for body in EDGE_CASE_BODIES
    ]
    responses.append((march(17), "[]"))
    tables["oos_responses"] = [
        (response_id, *row) for response_id, row in enumerate(responses)
    ]
    files = [(day, *file) for day in (march(1), march(2)) for file in EDGE_CASE_FILES]
    tables["landed_csv"] = [(file_id, *row) for file_id, row in enumerate(files)]
    return tables


def _generate_dumps(base_rows: list[tuple], rng: random.Random) -> list[tuple]:
    """Generate four snapshots with duplicate, deleted and reappearing rows.

    One snapshot contains only an all-null row.
    """
    dates = sorted(rng.sample(RUN_DATES, 4))
    rows = [(*[None] * len(base_rows[0]), day) for day in dates]
    for day in (dates[0], *dates[2:]):
        rows += [
            (*row, day)
            for row in base_rows
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))
        ]
    rng.shuffle(rows)
    return rows
