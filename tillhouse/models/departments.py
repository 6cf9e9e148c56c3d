"""Product department classification based on the words in product names."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.operators.joins import lookup
from tillhouse.operators.keys import top_n_per_group
from tillhouse.schema import PRODUCTS
from tillhouse.sources.scratch import materialize
from tillhouse.star import open_star_schema

# Every fifth product is held out from training to measure accuracy.
HOLDOUT_MODULUS = 5
# Additive smoothing: the pseudocount of uninformative occurrences added to each word.
_SMOOTHING = 3
# Weights are scaled to integers so their total does not depend on summation order.
_WORD_WEIGHT_SCALE = 10_000


def fit_word_weights(labelled: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute a weight (`vote`) for each `word` and department in which it is overrepresented.

    The weight is the squared increase in the department's probability given the word. One
    discriminative word therefore outweighs any number of common words, whose weights truncate to
    zero. Naive Bayes accumulates their noise and is much less accurate on a small catalogue.
    """
    counts = _explode_words(labelled).groupBy("word", "department_id").count()
    word_total = F.sum("count").over(Window.partitionBy("word"))
    probability_gain = (F.col("count") - word_total * F.col("prior")) / (
        word_total + _SMOOTHING
    )
    weight = (probability_gain * F.abs(probability_gain) * _WORD_WEIGHT_SCALE).cast(
        "bigint"
    )
    return (
        lookup(counts, priors, "department_id")
        .select("word", "department_id", weight.alias("vote"))
        .filter(F.col("vote") > 0)
    )


def predict_departments(labelled: DataFrame, products: DataFrame) -> DataFrame:
    """Add `predicted_department_id`, defaulting to the majority class if no word has a weight."""
    counts = labelled.groupBy("department_id").count()
    sort_key = F.struct(-F.col("count"), "department_id")
    num_examples, majority_class = counts.agg(
        total("count"), F.min_by("department_id", sort_key)
    ).first()
    priors = counts.select(
        "department_id", (F.col("count") / max(num_examples, 1)).alias("prior")
    )
    weights = materialize(fit_word_weights(labelled, priors))
    scores = (
        lookup(
            _explode_words(products).select("product_id", "word"),
            weights,
            "word",
            "inner",
        )
        .groupBy("product_id", F.col("department_id").alias("winner"))
        .agg(F.sum("vote").alias("votes"))
    )
    top_departments = top_n_per_group(
        scores, ["product_id"], [F.desc("votes"), "winner"], 1
    )
    predicted = F.coalesce("winner", F.lit(majority_class)).alias(
        "predicted_department_id"
    )
    return products.join(top_departments, "product_id", "left").select(
        *products.columns, predicted
    )


def predict_with_holdout(products: DataFrame) -> DataFrame:
    """Predict for all products, excluding unlabelled products and the holdout set from training."""
    held_out = F.isnull("department_id") | (F.col("product_id") % HOLDOUT_MODULUS == 0)
    dataset = materialize(
        products.select(
            "product_id", "product_name", "department_id", held_out.alias("held_out")
        )
    )
    return predict_departments(dataset.filter(~F.col("held_out")), dataset).drop(
        "product_name"
    )


def product_department_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict each product's department to fill missing values and detect misclassified products.

    Returns one row per `product_id` with its recorded `department_id` and its
    `predicted_department_id`. Products marked `held_out` are excluded from training, so those that
    have a department can be used to measure accuracy.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return predict_with_holdout(star.dimension(PRODUCTS))


def _explode_words(products: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("product_name"), F.lit(r"[\p{L}\p{N}]++"), 0)
    return products.withColumn("word", F.explode(F.array_distinct(words)))
