"""Quality filtering by weak supervision: rules vote, and their votes are weighted without labels.

A filter that requires every rule to pass is as strict as its worst rule. Instead, each rule votes
good, votes bad or abstains, expectation-maximisation estimates each rule's accuracy from their
agreement (Dawid and Skene, 1979), and a document is kept if it is likely to be good.

The texts are scanned once, using only built-in expressions. Estimation needs only the document
count per vote pattern, and there are at most 3**num_rules patterns.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import WORD_PATTERN, pack_input_columns, text_or_empty
from tillhouse.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
OUTPUT_COLUMNS = (*BASE_COUNTS, "base_failed", "kept", "quality", "objections")

# Twelve rules produce at most about half a million vote patterns.
_MAX_RULES = 12
_MAX_ITERATIONS = 500
# Pseudo-count and accuracy of the prior, which stabilises estimates on small tables.
_PRIOR_VOTES, _PRIOR_ACCURACY = 10.0, 0.8


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates on the `compute_text_counts` columns. Abstains if neither holds."""

    name: str
    bad_if: str
    good_if: str

    def vote(self) -> Column:
        """Return a column that evaluates to `BAD`, `GOOD` or `ABSTAIN`."""
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


# Rules for prose in any language with space-separated words.
PROSE_RULES = (
    Rule("symbols", "n_symbols > 0.2 * n_words", "n_symbols < 0.05 * n_words"),
    Rule("letters", "n_letters < 0.75 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule("capitals", "n_capitals > 0.4 * n_letters", "n_capitals < 0.15 * n_letters"),
    Rule(
        "exclamations",
        "n_exclamations > 0.2 * n_words",
        "n_exclamations < 0.05 * n_words",
    ),
    Rule(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.85 * n_words"
    ),
    Rule(
        "short_words",
        "n_short_words < 0.08 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
        "word_chars > 3.5 * n_words AND word_chars < 7 * n_words",
    ),
    Rule(
        "repeated_words",
        "n_repeat_words > 0.35 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_lines > 2 AND n_dup_lines = 0",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words < power(n_words, 0.75)",
        "n_distinct_words > power(n_words, 0.85)",
    ),
)


@dataclass(frozen=True)
class RuleAccuracies:
    """The fraction of good documents, and each rule's per-class accuracy when it votes."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of being good and the log-likelihood ratios of good/bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.on_good / (1 - self.on_bad)),
            np.log((1 - self.on_good) / self.on_bad),
        )

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the probability that a document is good, given its votes."""
        prior, good_weights, bad_weights = self.evidence()
        log_odds = F.lit(prior)
        for vote, good_weight, bad_weight in zip(
            votes, good_weights.tolist(), bad_weights.tolist()
        ):
            log_odds += (
                F.when(vote == GOOD, good_weight)
                .when(vote == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    min_quality: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add the `BASE_COUNTS` columns and the filtering decision to each row.

    `quality` is the probability of being good and `objections` lists the rules that voted bad.
    Texts that are too short or too repetitive are marked `base_failed` and are never `kept`. Null
    texts are treated as empty, so their counts are zero. Duplicate rows get the same result, and
    each counts towards the estimates. Empty input returns an empty result.

    Args:
        columns: the input columns to return. Defaults to all.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(
            f"between 1 and {_MAX_RULES} rules are needed, not {len(rules)}"
        )
    doc_stats = materialize(
        compute_text_counts(
            docs.select(pack_input_columns(docs, columns, OUTPUT_COLUMNS), "text")
        )
    )
    votes = [rule.vote() for rule in rules]
    pattern_counts = doc_stats.groupBy(F.array(*votes)).count().collect()
    accuracies = estimate_accuracies(
        {tuple(pattern): n for pattern, n in pattern_counts}, len(rules)
    )
    quality = accuracies.posterior(votes)
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    failed_rules = [F.when(vote == BAD, rule.name) for rule, vote in zip(rules, votes)]
    return doc_stats.select(
        "document.*",
        *BASE_COUNTS,
        base_failed.alias("base_failed"),
        (~base_failed & (quality >= min_quality)).alias("kept"),
        quality.alias("quality"),
        F.array_compact(F.array(*failed_rules)).alias("objections"),
    )


def estimate_accuracies(
    pattern_counts: Mapping[tuple[int, ...], int], num_rules: int
) -> RuleAccuracies:
    """Fit rule accuracies to the document counts per vote pattern by expectation-maximisation.

    Assumes that abstentions are uninformative and that no rule is worse than chance.
    """
    patterns = sorted(pattern_counts)
    votes = np.array(patterns, int).reshape(-1, num_rules)
    counts = np.array([pattern_counts[pattern] for pattern in patterns], float)
    voted_good = votes == GOOD
    voted_bad = votes == BAD

    def compute_accuracy(weights: np.ndarray, is_correct: np.ndarray) -> np.ndarray:
        correct_votes = weights @ is_correct + _PRIOR_VOTES * _PRIOR_ACCURACY
        return correct_votes / (weights @ (votes != ABSTAIN) + _PRIOR_VOTES)

    # Initialise by treating a document as good only if no rule voted bad.
    p_good = 1.0 - voted_bad.any(axis=1)
    for _ in range(_MAX_ITERATIONS):
        sensitivity = compute_accuracy(counts * p_good, voted_good)
        specificity = np.maximum(
            compute_accuracy(counts * (1 - p_good), voted_bad), 1 - sensitivity
        )
        fitted = RuleAccuracies(
            (counts @ p_good + 1) / (counts.sum() + 2), sensitivity, specificity
        )
        prior, good_weights, bad_weights = fitted.evidence()
        prev_p_good = p_good
        p_good = 1 / (
            1 + np.exp(-(prior + voted_good @ good_weights + voted_bad @ bad_weights))
        )
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
            break
    return fitted


def compute_text_counts(df: DataFrame) -> DataFrame:
    """Replace the `text` column with the count columns that rules are evaluated on."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_letters": F.length(F.array_join(words, ""))
        - count_matches(r"[^\p{L}\p{M}\s]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_exclamations": count_matches("!"),
        "n_plain_words": F.size("plain_words"),
        "n_short_words": F.size(
            F.filter("plain_words", lambda word: F.length(word) <= 3)
        ),
    }
    other_columns = [name for name in df.columns if name != "text"]
    tokenized = df.withColumn("text", text_or_empty()).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            # Letters, apostrophes and hyphens, with at most one trailing punctuation mark.
            "plain_words": F.regexp_extract_all(
                text, F.lit(r"(?<!\S)(\p{L}[\p{L}\p{M}'’-]*+)[.,;:!?]?(?!\S)"), 1
            ),
        }
    )
    return tokenized.select(
        *other_columns, *[n.cast("bigint").alias(name) for name, n in counts.items()]
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting so that duplicates are adjacent."""
    num_trigrams = F.size(words) - 2
    trigrams = F.arrays_zip(
        *[
            F.slice(words, offset + 1, num_trigrams).alias(name)
            for offset, name in enumerate("abc")
        ],
        F.sequence(F.lit(1), num_trigrams).alias("at"),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def get_duplicate_positions(left: Column, right: Column) -> Column:
            is_duplicate = (
                (left.c == right.c) & (left.b == right.b) & (left.a == right.a)
            )
            positions = [
                trigram.at + offset for trigram in (left, right) for offset in range(3)
            ]
            return F.when(is_duplicate, F.array(*positions))

        duplicate_positions = F.array_compact(
            F.zip_with(
                sorted_trigrams,
                F.slice(sorted_trigrams, 2, num_trigrams),
                get_duplicate_positions,
            )
        )
        return F.size(F.array_distinct(F.flatten(duplicate_positions)))

    return F.when(
        num_trigrams > 1, _evaluate_once(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return F.transform(F.array(value), func)[0]
