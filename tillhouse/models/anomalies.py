"""Order anomaly scoring against a per-client baseline.

An order's metrics are its size and the surprisal of its products, departments and store, given
the client's other orders. Each metric is then compared with the client's leave-one-out baseline.
Client statistics are smoothed with a global prior, so new clients are scored against the global
baseline.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import line_count, net_units, total
from tillhouse.operators.joins import lookup, salted_lookup
from tillhouse.reports.headers import derive_headers
from tillhouse.schema import PRODUCTS
from tillhouse.sources.scratch import materialize
from tillhouse.star import open_star_schema

# Minimum score, in standard deviations, at which an order is flagged.
ANOMALY_THRESHOLD = 4.0
# Weight of the global prior, as an equivalent number of client orders.
_PRIOR_ORDERS = 5
_MIN_VARIANCE = 0.01
_ATTRIBUTES = ["product", "department", "store"]
_METRICS = ["size", *_ATTRIBUTES]
_CLIENT_ATTRIBUTE_KEY = ["client_id", "kind", "value"]


def score_orders(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per order with a score for each metric and a combined anomaly score.

    Scores are z-scores against the client's baseline: absolute for size, clipped at zero otherwise.
    `anomaly_score` is their Euclidean norm and `main_reason` names the highest-scoring metric. Each
    order is assigned to the most frequent client and store among its lines.
    """
    lines = materialize(lines.filter(F.isnotnull("order_id")))
    headers = derive_headers(lines).select("order_id", "client_id", "store_id")
    resolved_lines = salted_lookup(
        lines.drop("client_id", "store_id"), headers, "order_id", "inner"
    )
    attributes = materialize(_extract_order_attributes(resolved_lines, products))
    orders = materialize(
        _compute_order_metrics(
            lookup(attributes, _compute_surprisal(attributes), _CLIENT_ATTRIBUTE_KEY)
        )
    )

    scores = [F.col(f"{name}_score") for name in _METRICS]
    named_scores = F.arrays_zip(
        F.array(scores).alias("score"), F.lit(_METRICS).alias("name")
    )
    main_reason = F.when(F.col("anomaly_score") > 0, F.array_max(named_scores)["name"])
    return (
        _standardise(orders)
        .withColumn("anomaly_score", F.sqrt(sum(score * score for score in scores)))
        .withColumn("main_reason", main_reason)
        .withColumn("is_flagged", F.col("anomaly_score") >= ANOMALY_THRESHOLD)
    )


def order_anomaly_scores(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score orders by how unusual they are for their client, to catch entry errors and misuse.

    Returns one row per `order_id` with its client, store, `line_count` and net `units`; a
    `size_score`, `product_score`, `department_score` and `store_score`; the combined
    `anomaly_score`; the `main_reason`; and `is_flagged` for orders that need review.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return score_orders(star.lines(), star.dimension(PRODUCTS))


def _extract_order_attributes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Unpivot each order's products, departments and store into one row per `kind` and `value`."""
    departments = products.select("product_id", "department_id")
    values = F.array([f"{attribute}_id" for attribute in _ATTRIBUTES])
    return (
        lookup(lines, departments, "product_id")
        .select(
            "order_id",
            "client_id",
            "quantity",
            F.posexplode(values).alias("kind", "value"),
        )
        .filter(F.isnotnull("value"))
        .groupBy("order_id", *_CLIENT_ATTRIBUTE_KEY)
        .agg(
            line_count(),
            net_units(),
            total(F.abs(F.col("quantity").cast("long"))).alias("moved"),
        )
    )


def _compute_surprisal(attributes: DataFrame) -> DataFrame:
    """Compute `surprise` per client and attribute: -log P(value is in another of their orders)."""
    frequencies = materialize(
        attributes.groupBy(*_CLIENT_ATTRIBUTE_KEY).agg(F.count("*").alias("times"))
    )
    clients = materialize(
        attributes.groupBy("client_id").agg(
            F.count_distinct("order_id").alias("orders")
        )
    )
    total_orders = clients.agg(total("orders")).first()[0] or 1
    priors = frequencies.groupBy("kind", "value").agg(
        (F.sum("times") / total_orders).alias("share")
    )
    other_count = F.col("times") - 1
    other_orders = F.col("orders") - 1
    probability = (other_count + _PRIOR_ORDERS * F.col("share")) / (
        other_orders + _PRIOR_ORDERS
    )
    joined = lookup(
        lookup(frequencies, priors, ["kind", "value"]), clients, "client_id", "inner"
    )
    return joined.select(
        *_CLIENT_ATTRIBUTE_KEY, (-F.log(probability)).alias("surprise")
    )


def _compute_order_metrics(scored_attributes: DataFrame) -> DataFrame:
    def when_attribute(attribute: str, column: str) -> Column:
        return F.when(F.col("kind") == _ATTRIBUTES.index(attribute), F.col(column))

    # Every line has a product, so summing the product rows gives the order totals.
    return scored_attributes.groupBy("order_id").agg(
        F.min("client_id").alias("client_id"),
        F.min(when_attribute("store", "value")).alias("store_id"),
        F.sum(when_attribute("product", "line_count")).alias("line_count"),
        F.sum(when_attribute("product", "units")).alias("units"),
        F.log1p(F.sum(when_attribute("product", "moved"))).alias("size"),
        *[F.avg(when_attribute(name, "surprise")).alias(name) for name in _ATTRIBUTES],
    )


def _standardise(orders: DataFrame) -> DataFrame:
    """Replace each metric with its z-score against the client's other orders, or 0 if null."""
    sums = [
        total(term).alias(alias)
        for name in _METRICS
        for alias, term in _moment_terms(name).items()
    ]
    global_sums = orders.agg(*sums).first()
    with_client_sums = lookup(
        orders, orders.groupBy("client_id").agg(*sums), "client_id"
    )
    scores = [_z_score(name, global_sums).alias(f"{name}_score") for name in _METRICS]
    return with_client_sums.select(*orders.drop(*_METRICS).columns, *scores)


def _moment_terms(metric: str) -> dict[str, Column]:
    """Return an order's contribution to a metric's count, sum and sum of squares."""
    value = F.col(metric)
    return {
        f"{metric}_count": value.isNotNull().cast("int"),
        f"{metric}_sum": value,
        f"{metric}_squares": value * value,
    }


def _z_score(metric: str, global_sums: Row) -> Column:
    # Smooth the client's leave-one-out sums with the global sums, scaled to _PRIOR_ORDERS orders.
    prior_weight = _PRIOR_ORDERS / max(global_sums[f"{metric}_count"], 1)
    count, sum_values, sum_squares = (
        F.zeroifnull(F.col(alias) - order_term) + prior_weight * global_sums[alias]
        for alias, order_term in _moment_terms(metric).items()
    )
    mean = F.try_divide(sum_values, count)
    variance = F.greatest(
        F.try_divide(sum_squares, count) - mean * mean, F.lit(_MIN_VARIANCE)
    )
    z_score = (F.col(metric) - mean) / F.sqrt(variance)
    return F.greatest(F.abs(z_score) if metric == "size" else z_score, F.lit(0.0))
