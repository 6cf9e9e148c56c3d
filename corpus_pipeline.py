"""Build a training mix from raw documents: filter, deduplicate twice, decontaminate and mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which
contains the labels and the benchmark. Its output is materialized before the next stage starts.
Every stage processes texts without truncation and returns empty output for empty input. Columns
outside the document schema pass through unchanged, regardless of their names.
"""

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import drop_contaminated, find_leaks
from tillhouse.llm.line_dedup import remove_repeated_units
from tillhouse.llm.mixing import weight_round_robin, explode_copies, plan_mix
from tillhouse.llm.quality_ranker import classify_quality, train_ranker
from tillhouse.llm.queries import SOURCE_WEIGHTS, read_table, read_training_labels
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.sources.scratch import run_in_stages

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
_CONTAMINATION_NGRAM_WORDS = 13


def _preserve_columns(stage: Stage) -> Stage:
    """Wrap a stage to return its input columns, aliasing extra ones to avoid name collisions."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            name if name in _DOCUMENT_COLUMNS else f"extra_{position}"
            for position, name in enumerate(docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@_preserve_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Texts that are null or contain no words are dropped, long texts are scored in full, and
    identical texts get the same result. Rows with a null ID are scored but excluded from training.
    """
    ranker = train_ranker(docs, read_training_labels(spark, sf_dir, "quality"))
    return classify_quality(docs, ranker).filter("accepted")


@_preserve_columns
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group.

    Null IDs sort last, and ties are broken by text hash. Identical rows are reduced to one. All
    texts that are null or contain no words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


@_preserve_columns
def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping the first occurrence, and drop emptied documents.

    `n_chars` is recomputed for modified documents. Null and empty input texts are unchanged, null
    IDs sort last, and duplicate rows have the same spans removed.
    """
    has_removed_spans = F.size("removed_spans") > 0
    deduped_df = remove_repeated_units(docs).withColumn("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars",
            F.coalesce(F.when(has_removed_spans, F.length("text")), "n_chars"),
        )
    return deduped_df.filter(~has_removed_spans | (F.col("text") != ""))


@_preserve_columns
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or any 13 consecutive words of one.

    Partial matches count because line deduplication leaves only fragments of an item in later
    documents. Null and empty texts are kept. Rows sharing an ID, null or not, are each checked by
    their own text.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, find_leaks(docs, benchmark_df, piece_words=_CONTAMINATION_NGRAM_WORDS)
    )


@_preserve_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero or more copies of each.

    Null is a separate source, null text counts as zero words, and duplicate rows are sampled
    individually.
    """
    return explode_copies(plan_mix(docs, weight_round_robin(SOURCE_WEIGHTS)))


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_text),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus directory's `documents` table and return the training mix."""
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_in_stages(read_table(spark, sf_dir, "documents"), stages)
