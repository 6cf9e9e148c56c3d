"""Purchase histories are materialized as a few scalar columns, not as derived feature arrays."""

from datetime import timedelta

from tests.tables import march, create_order_lines_df
from tillhouse.models import repeat_buying
from tillhouse.sources.scratch import materialize


def test_feature_arrays_are_not_materialized(spark, monkeypatch):
    schemas = []

    def spy_materialize(df):
        schemas.append(df.schema.simpleString())
        return materialize(df)

    monkeypatch.setattr(repeat_buying, "materialize", spy_materialize)
    lines = [(n, n % 5, n % 7, 1, 1, march(1) - timedelta(n)) for n in range(1, 141)]
    predictions = repeat_buying.predict_reorders(
        create_order_lines_df(spark, lines * 2), march(1)
    ).collect()
    assert len(predictions) == 35 and all(
        row.purchases == 4 and 0 < row.probability < 1 for row in predictions
    )
    assert schemas and not any("array" in schema for schema in schemas)
