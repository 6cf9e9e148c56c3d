"""Predict product reorders and client churn over the next four weeks.

Both models are logistic regressions on the recency, frequency and tenure of a purchase history.
Training examples are snapshots of that history at earlier cutoff dates, labelled by whether a
purchase followed within four weeks.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import day
from tillhouse.operators.frames import prevent_filter_pushdown
from tillhouse.operators.joins import star_join
from tillhouse.operators.skew import transform_by_key
from tillhouse.schema import ORDERS
from tillhouse.sources.scratch import materialize
from tillhouse.star import StarSchema, open_star_schema

HORIZON_DAYS = 28
# Number of earlier horizons used for training, each with its full preceding history.
TRAINING_HORIZONS = 2
# Half-lives, in days, of the exponentially decayed purchase counts.
_HALF_LIVES = (14, 60)


def predict_reorders(
    lines: DataFrame, start: date | None, training_horizons: int = TRAINING_HORIZONS
) -> DataFrame:
    """Predict the `probability` that a client reorders a product in the horizon from `start`.

    Features cover the client-product history, the client's overall activity and the product's
    reorder rate across all clients.
    """
    pair_keys = ["client_id", "product_id"]
    days = _purchase_days(lines, pair_keys, start)
    pairs = materialize(_build_histories(days, pair_keys, training_horizons))
    clients = materialize(_build_histories(days, ["client_id"], training_horizons))
    loyalty = F.log(
        (F.sum("history.purchases") - F.count("*") + 1) / (F.count("*") + 10)
    )
    products = materialize(
        pairs.groupBy("product_id", "back").agg(loyalty.alias("loyalty"))
    )
    activity = clients.select("client_id", "back", F.col("history").alias("activity"))
    # Join the wider table last to avoid shuffling its columns with the pairs.
    joined = star_join(
        pairs, {("product_id", "back"): products, ("client_id", "back"): activity}
    )
    features = [*_features("history"), *_features("activity"), F.col("loyalty")]
    return _fit_and_predict(joined, features).select(
        *pair_keys,
        "history.purchases",
        F.col("buys_again").alias("is_reordered"),
        "probability",
    )


def predict_churn(
    lines: DataFrame, start: date | None, training_horizons: int = TRAINING_HORIZONS
) -> DataFrame:
    """Predict the `risk` that a client makes no purchase in the horizon from `start`."""
    days = _purchase_days(lines, ["client_id"], start)
    clients = _build_histories(days, ["client_id"], training_horizons)
    return _fit_and_predict(clients, _features("history")).select(
        "client_id",
        F.date_sub(day(start), "history.recency").alias("last_order_date"),
        (~F.col("buys_again")).alias("is_lapsed"),
        (1 - F.col("probability")).alias("risk"),
    )


def reorder_prediction(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict which products each client will reorder within a four-week horizon.

    The horizon is the last four weeks before the run date and is held out from training.

    Returns one row per `client_id` and `product_id` purchased before the horizon, with the number
    of purchase days (`purchases`), the `is_reordered` label and its predicted `probability`.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return predict_reorders(star.lines(keep_copies=True), _horizon_start(star))


def client_churn_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict each client's probability of making no purchase within a four-week horizon.

    The horizon is the last four weeks before the run date and is held out from training.

    Returns one row per `client_id` with a purchase before the horizon, with the `last_order_date`
    as of the cutoff, the `is_lapsed` label and its predicted `risk`.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return predict_churn(star.lines(keep_copies=True), _horizon_start(star))


def _horizon_start(star: StarSchema) -> date | None:
    run_date = star.load_date(ORDERS)
    return run_date and run_date - timedelta(HORIZON_DAYS)


def _purchase_days(
    lines: DataFrame, keys: Sequence[str], start: date | None
) -> DataFrame:
    """Materialize each purchase's keys and its offset in days before the horizon `start`."""
    days_before = F.datediff(day(start), "order_date").alias("days_before")
    purchases = lines.filter(F.col("quantity") > 0).select(*keys, days_before)
    return materialize(prevent_filter_pushdown(purchases, "days_before").dropna())


def _build_histories(
    days: DataFrame, keys: Sequence[str], training_horizons: int
) -> DataFrame:
    """Aggregate the prior `history` and the `buys_again` label for each key and horizon.

    `back` is the offset from the latest horizon. `history` holds the aggregates that `_features`
    is derived from. They are much smaller than the features, so they are stored and joined instead.
    """
    age = F.col("days_before") - HORIZON_DAYS * F.col("back")
    past_age = F.when(age > 0, age)
    history = F.struct(
        F.count(past_age).alias("purchases"),
        F.min(past_age).alias("recency"),
        F.max(past_age).alias("span"),
        *[
            F.sum(F.pow(0.5, past_age / half_life)).alias(f"weighted_{half_life}")
            for half_life in _HALF_LIVES
        ],
    )
    buys_again = F.bool_or(age.between(1 - HORIZON_DAYS, 0))

    def aggregate_history(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .withColumn(
                "back", F.explode(F.sequence(F.lit(0), F.lit(training_horizons)))
            )
            .groupBy(*keys, "back")
            .agg(history.alias("history"), buys_again.alias("buys_again"))
            .filter(F.col("history.purchases") > 0)
        )

    return transform_by_key(days.select(*keys, "days_before"), keys, aggregate_history)


def _features(history: str) -> list[Column]:
    """Build the regression features from the struct column named by `history`."""
    purchases, recency, span = (
        F.col(history)[name] for name in ("purchases", "recency", "span")
    )
    decayed_counts = [
        F.col(history)[f"weighted_{half_life}"] for half_life in _HALF_LIVES
    ]
    # Age features saturate to limit the effect of outliers such as a mistyped year.
    age_features = [F.log(days / (days + 365)) for days in (recency, span)]
    overdue_ratio = recency * purchases / (span - recency + HORIZON_DAYS)
    frequency_features = [F.log(purchases), F.pow(purchases, -1)]
    return [
        *frequency_features,
        *age_features,
        *map(F.log1p, [overdue_ratio, *decayed_counts]),
    ]


def _fit_and_predict(histories: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Train on earlier horizons and score the latest one with a repurchase `probability`."""
    histories = materialize(histories)
    probability = _fit(histories.filter(F.col("back") > 0), features)
    return histories.filter(F.col("back") == 0).withColumn("probability", probability)


def _fit(examples: DataFrame, features: Sequence[Column]) -> Column:
    row_count, positive_count = examples.agg(
        F.count("*"), F.count_if("buys_again")
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    labelled = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("buys_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3 + 1 / row_count, tol=1e-4).fit(labelled)
    terms = [
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
