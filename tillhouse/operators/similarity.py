"""Match strings at edit distance 1 without an all-pairs comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import shuffle_partitions


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Return (`id`, `hub`) edges that connect all strings at edit distance 1 within a block.

    `texts` has a unique `id` for each distinct `block` and `text`. An edit inserts, deletes or
    substitutes one code point. Two strings are one edit apart if and only if they share a
    pattern: the string with one wildcard substituted or inserted. Each string is linked only to
    the smallest id per pattern, so cost and edge count scale with the total string length.
    Because the strings are distinct, the number sharing a pattern is bounded by the alphabet size.
    """
    pattern_window = Window.partitionBy("block", "head", "tail")
    candidate_edges = (
        _wildcard_patterns(texts)
        .select("id", F.min("id").over(pattern_window).alias("hub"))
        .filter(F.col("id") != F.col("hub"))
        .distinct()
    )
    # Pattern hashes can collide, so verify the few candidates against the original strings.
    return (
        candidate_edges.join(texts.select("id", "text"), "id")
        .join(
            texts.select(F.col("id").alias("hub"), F.col("text").alias("hub_text")),
            "hub",
        )
        .filter(F.levenshtein("text", "hub_text", 1) == 1)
        .select("id", "hub")
    )


def _wildcard_patterns(texts: DataFrame) -> DataFrame:
    """Generate each wildcard pattern as hashes of its prefix (`head`) and suffix (`tail`).

    A prefix hash is the XOR of its characters, each hashed with its offset from the start; a
    suffix hash uses offsets from the end. Cumulative XORs compute them all in one pass for any
    string length. A leading sentinel allows a wildcard before the first character.
    """
    padded_text = F.concat(F.lit("^"), "text")
    char_hashes = (
        texts.repartition(shuffle_partitions(texts.sparkSession), "id")
        .withColumn("length", F.length("text"))
        .select(
            "id",
            "block",
            "length",
            F.posexplode(F.split(padded_text, "")).alias("at", "letter"),
        )
        .select(
            "id",
            "block",
            "at",
            F.xxhash64("letter", "at").alias("from_start"),
            F.xxhash64("letter", F.col("length") - F.col("at")).alias("from_end"),
        )
    )
    text_window = Window.partitionBy("id").orderBy("at")
    running_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    suffix_xor = F.bit_xor("from_end")
    cumulative_hashes = char_hashes.withColumns(
        {
            "through": F.bit_xor("from_start").over(running_window),
            "tail": suffix_xor.over(full_window).bitwiseXOR(
                suffix_xor.over(running_window)
            ),
        }
    )
    prefix_hashes = F.array("through", F.col("through").bitwiseXOR(F.col("from_start")))
    return cumulative_hashes.select(
        "id", "block", F.explode(prefix_hashes).alias("head"), "tail"
    )
