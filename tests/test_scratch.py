"""A staged run cleans up only the intermediate results that it materialized."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from tests.comparing import collect_sorted_rows
from tillhouse.sources.scratch import materialize, run_in_stages


def get_input_dir(df: DataFrame) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_staged_run_keeps_only_input_and_final_result(spark):
    source_df = materialize(spark.range(3))
    scratch_dirs = []

    def double_ids(df: DataFrame) -> DataFrame:
        doubled_df = materialize(df.selectExpr("2 * id AS id"))
        scratch_dirs.extend([get_input_dir(df), get_input_dir(doubled_df)])
        return doubled_df

    result_df = run_in_stages(source_df, [double_ids] * 3)
    assert collect_sorted_rows(result_df) == [(0,), (8,), (16,)]
    assert [path for path in scratch_dirs if path.exists()] == [
        get_input_dir(source_df)
    ]


def test_data_materialized_after_failed_run_is_not_deleted(spark):
    with pytest.raises(ZeroDivisionError):
        run_in_stages(spark.range(3), [lambda df: df.limit(1 // 0)])
    materialized_df = materialize(spark.range(3))
    run_in_stages(materialized_df, [lambda df: df] * 2)
    assert materialized_df.count() == 3
