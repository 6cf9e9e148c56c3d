"""The document table schema and conventions shared by all operators.

A document has an integer `doc_id` and a `text`. Both are nullable, and ids need not be unique: rows
are identified by id and text together, and null ids sort last. Additional columns pass through,
except that an output column replaces an input column of the same name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies a document in intermediate tables. Neither column is ever null.
DOCUMENT_KEY = ("doc_rank", "text_hash")
DOCUMENT_KEY_SCHEMA = "doc_rank bigint, text_hash bigint"

_MAX_RANK = 2**63 - 1


def key_columns() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns. They depend only on the row, so task retries are safe."""
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(_MAX_RANK)).alias("doc_rank"),
        F.xxhash64(text_or_empty(), doc_id.isNull()).alias("text_hash"),
    ]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def null_safe_join_key(column: str) -> Column:
    """Build a join key for a string column in which null is a distinct value that sorts last."""
    return F.coalesce(F.concat(F.lit("+"), F.col(column).cast("string")), F.lit("-"))


def join_on_document_key(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the documents to `annotations`, which must have at most one row per `DOCUMENT_KEY`."""
    added_cols = [name for name in annotations.columns if name not in DOCUMENT_KEY]
    packed = docs.drop(*added_cols).select(
        F.struct("*").alias("document"), *key_columns()
    )
    return packed.join(annotations, list(DOCUMENT_KEY), how).select(
        "document.*", *added_cols
    )


def pack_input_columns(
    docs: DataFrame, columns: Sequence[str] | None, output_cols: Sequence[str]
) -> Column:
    """Pack input `columns` (default: all) into a `document` struct to avoid name collisions."""
    names = docs.columns if columns is None else columns
    quoted = [
        "`" + name.replace("`", "``") + "`"
        for name in names
        if name.lower() not in output_cols
    ]
    return F.struct(*quoted).alias("document")
