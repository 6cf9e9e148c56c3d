"""Cleaning and type-casting rules applied to every dump."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.casts import parse
from tillhouse.operators.skew import transform_by_key
from tillhouse.schema import Table


class MissingColumnError(ValueError):
    """Raised when a dump is missing a column declared in its table schema."""


def check_columns(df: DataFrame, table: Table) -> None:
    """Raise `MissingColumnError` if `df` is missing any column in the table schema."""
    if missing := [name for name in table.columns if name not in df.columns]:
        raise MissingColumnError(f"the {table.name} dump lacks {', '.join(missing)}")


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, matching a CSV round trip."""
    return df.replace("", None)


def clean(df: DataFrame, table: Table, keep_copies: bool = False) -> DataFrame:
    """Deduplicate, drop rows where the required column is null, then trim the name column.

    Order matters: rows that differ only by padding are both kept, and a blank name is kept as an
    empty string, so the key audit can detect them. Columns outside the schema, including
    `load_date`, pass through and are included in deduplication.

    Args:
        keep_copies: skip deduplication and its shuffle, for consumers whose results are not
            affected by duplicates.
    """
    return _apply_cleaning_rules(_validate_and_normalise(df, table), table, keep_copies)


def clean_and_cluster(df: DataFrame, table: Table) -> DataFrame:
    """Apply `clean`, using the same shuffle to co-locate rows by the `clustered_by` key.

    Clustered rows compress and aggregate much better. Hot key detection scans the key column an
    extra time, which is cheap for columnar formats but not for CSV.
    """
    if table.clustered_by is None:
        return clean(df, table)
    # Normalise string keys before the shuffle; changing them afterwards triggers a second one.
    return transform_by_key(
        _validate_and_normalise(df, table),
        [table.clustered_by],
        lambda subset: _apply_cleaning_rules(subset, table),
    )


def cast_to_strings(df: DataFrame, table: Table) -> DataFrame:
    """Cast the schema columns to strings, their type in Bronze and Silver."""
    return df.withColumns({name: F.col(name).cast("string") for name in table.columns})


def cast_to_warehouse_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast the schema columns to their warehouse types without adding or dropping rows."""
    check_columns(df, table)
    source_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: parse(F.col(name).cast("string"), data_type)
            for name, data_type in table.columns.items()
            if source_types[name] != data_type
        }
    )


def conform(df: DataFrame, table: Table, keep_copies: bool = False) -> DataFrame:
    """Clean raw rows, then cast them to the warehouse schema."""
    return cast_to_warehouse_types(clean(df, table, keep_copies), table)


def _validate_and_normalise(df: DataFrame, table: Table) -> DataFrame:
    """Validate columns and, if configured, convert empty strings to null before deduplication."""
    check_columns(df, table)
    return empty_as_null(df) if table.empty_is_null else df


def _apply_cleaning_rules(
    df: DataFrame, table: Table, keep_copies: bool = False
) -> DataFrame:
    if not keep_copies:
        df = df.distinct()
    if table.required:
        df = df.filter(F.col(table.required).isNotNull())
    if table.trimmed:
        df = df.withColumn(table.trimmed, F.trim(table.trimmed))
    return df
