"""Jobs that run each operator on a corpus directory with production settings.

The directory contains the Parquet tables `documents`, `labels`, `benchmark` and `conversations`.
The jobs return compact reports; the underlying operators also return the full texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import decontamination, toxicity
from tillhouse.llm.chat import rotate_perspectives
from tillhouse.llm.documents import text_or_empty
from tillhouse.llm.line_dedup import remove_repeated_units
from tillhouse.llm.mixing import weight_round_robin, plan_mix
from tillhouse.llm.quality_ranker import classify_quality, train_ranker
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.simhash import group_near_duplicates
from tillhouse.llm.suffix_dedup import deduplicate_substrings
from tillhouse.llm.token_counts import count_tokens, get_vocabulary_path
from tillhouse.llm.word_pieces import read_vocabulary

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, which must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(
    spark: SparkSession, corpus_dir: str, column: str
) -> DataFrame:
    """Read one column of the labels table as `label`, excluding held-out documents."""
    labels = read_table(spark, corpus_dir, "labels")
    return labels.filter(~held_out()).select("doc_id", F.col(column).alias("label"))


def quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply the quality rules to each document, marking those likely to be good as `kept`."""
    return apply_quality_rules(
        read_table(spark, corpus_dir, "documents"), columns=["doc_id"]
    )


def simhash_near_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, corpus_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_classifier(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained on pairs of labelled documents."""
    docs = read_table(spark, corpus_dir, "documents")
    ranker = train_ranker(docs, read_training_labels(spark, corpus_dir, "quality"))
    return classify_quality(docs, ranker, columns=["doc_id"]).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        F.col("accepted").cast("int").alias("predicted"),
    )


def suffix_array_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report per-document statistics after removing duplicate substrings of 200 bytes or more."""
    size = F.octet_length(text_or_empty()).cast("bigint")
    return deduplicate_substrings(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item and its position."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    leaks = decontamination.find_leaks(docs, read_table(spark, corpus_dir, "benchmark"))
    return decontamination.flag_contaminated(docs, leaks).drop("text")


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document for toxicity; `flagged` uses a per-language threshold."""
    docs = read_table(spark, corpus_dir, "documents")
    labels = read_training_labels(spark, corpus_dir, "toxic")
    model = toxicity.train_toxicity_model(docs, labels)
    scored = toxicity.score_toxicity(docs, model, columns=["doc_id", "lang"])
    return toxicity.flag_toxic(
        scored, toxicity.calibrate_thresholds(scored, labels)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def source_mixing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words each document contributes to the weighted source mix."""
    plan = plan_mix(
        read_table(spark, corpus_dir, "documents"), weight_round_robin(SOURCE_WEIGHTS)
    )
    sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove duplicate lines and passages across the corpus, keeping the first occurrence."""
    size = F.length(text_or_empty()).cast("bigint")
    return remove_repeated_units(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        size.alias("n_chars"),
        (size - F.zeroifnull(F.length("kept_text"))).alias("n_removed"),
        "removed_spans",
        "kept_text",
    )


def token_counts(
    spark: SparkSession, corpus_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Count the bytes, words and word-piece tokens of every document."""
    vocabulary = read_vocabulary(
        get_vocabulary_path("piece_bpe_32k.model", vocabulary_dir)
    )
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary).drop("text")


def chat_formatting(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans used for the training loss."""
    return rotate_perspectives(read_table(spark, corpus_dir, "conversations"))
