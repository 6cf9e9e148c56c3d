"""Small synthetic test corpora generated from random syllables."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba de fi go hu ké la mo nü pi qua ro su ti vo wa xe yo zu ña".split()
_SHORT_WORDS = "a of in the to is on an".split()


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name requires quoting."""
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in (*names, "odd.na`me")]
    )


def words(seed: int, word_count: int) -> list[str]:
    """Generate random words, about a third of which are short stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(word_count)
    ]


def generate_prose(seed: int, word_count: int = 150) -> str:
    """Generate text with ten words per sentence and forty words per line."""
    tokens = []
    for position, word in enumerate(words(seed, word_count), start=1):
        separator = ".\n" if position % 40 == 0 else ". " if position % 10 == 0 else " "
        tokens.append((word.capitalize() if position % 10 == 1 else word) + separator)
    return "".join(tokens).rstrip()


def generate_junk_text(seed: int, word_count: int = 150) -> str:
    """Generate low-quality text: symbol spam, all caps, a navigation menu or repeated words."""
    clean_words = words(seed, word_count)
    return [
        " ".join(word + "$$$" for word in clean_words),
        " ".join(word.upper() + "!!" for word in clean_words),
        " | ".join(word for word in clean_words if len(word) > 3),
        " ".join(word for word in clean_words[:5] for _ in range(word_count // 5)),
    ][seed % 4]


def generate_edge_case_documents(
    first_id: int = 9000,
) -> list[tuple[int | None, str | None]]:
    """Generate documents with edge-case texts and IDs.

    Covers null, empty, blank, periodic and very long texts, null and duplicate IDs, and a
    duplicate row.
    """
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two words",
        "a" * 3000,
        "la " * 700,
        "İß 😀 日本語 text with \x00 odd\x85spaces " * 12,
        generate_prose(first_id, 50_000),
    ]
    return [
        *enumerate(texts, start=first_id),
        (None, generate_prose(first_id + 1)),
        (None, generate_prose(first_id + 2)),
        (-5, generate_prose(first_id + 3)),
        (-5, generate_prose(first_id + 4)),
        *[(2**40, generate_prose(first_id + 5))] * 2,
    ]
