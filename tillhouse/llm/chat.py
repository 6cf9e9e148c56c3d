"""Build training examples from group conversations, one from each participant's perspective.

In each example, the participant's own turns get the assistant role and contribute to the loss,
while all other participants are named users. Only built-in expressions are used, and the turns of
an unsplit conversation are shuffled once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import null_safe_join_key, text_or_empty
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import with_running_totals
from tillhouse.sources.scratch import materialize

# Estimated per-turn overhead of the markers and role, used when measuring conversation length.
_CHARS_PER_TURN = 40


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: `start`, the role, a newline, the text, `end` and another newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    named_user: str = "user name="

    def defused(self, text: Column) -> Column:
        """Escape each marker in `text` by inserting a space, to prevent turn injection."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    system_role: str = "system",
    template: ChatTemplate = ChatTemplate(),
    max_chars: int | None = None,
) -> DataFrame:
    """Return one row per `conv_id`, `part` and `perspective`, with its `text` and `loss_spans`.

    Spans are zero-based character offsets covering the text and end marker of the participant's
    own turns. Unless `max_chars` is set, each conversation is a single part numbered 0.

    Turns are deduplicated and ordered by `turn` (nulls last), then by speaker and text. Null text
    is treated as empty, and turns with a null `conv_id` form one conversation. A null speaker is
    rendered as an unnamed user. Null speakers and `system_role` get no perspective, so a
    conversation with only such turns produces no rows. Other columns are ignored.

    Args:
        turns: rows with `conv_id`, `turn`, `text` and the column named by `speaker_col`.
        max_chars: split conversations at turn boundaries into parts of about this size. Each part
            is treated as a separate conversation, with perspectives only for its own speakers.
    """
    speaker = F.col("speaker")
    perspective = F.col("perspective")
    normalized_turns = turns.select(
        "conv_id",
        "turn",
        F.col(speaker_col).cast("string").alias("speaker"),
        text_or_empty().alias("text"),
    )
    part_key = ["conv_id", "part"]
    example_key = ["conv_id", "part", "perspective"]
    participants = F.collect_set(F.when(speaker != system_role, speaker)).over(
        Window.partitionBy(part_key)
    )
    exploded_turns = (
        _split_conversations(normalized_turns, max_chars)
        .distinct()
        .withColumn("participants", participants)
        .withColumn("perspective", F.explode("participants"))
    )

    is_assistant = speaker.eqNullSafe(perspective)
    speaker_name = F.regexp_replace(template.defused(speaker), r"\s", "_")
    role = (
        F.when(is_assistant, "assistant")
        .when(speaker == system_role, "system")
        .when(speaker.isNull(), "user")
        .otherwise(F.concat(F.lit(template.named_user), speaker_name))
    )
    rendered = exploded_turns.withColumns(
        {
            "head": F.concat(F.lit(template.start), role, F.lit("\n")),
            "body": F.concat(template.defused(F.col("text")), F.lit(template.end)),
        }
    )
    turn_window = Window.partitionBy(example_key).orderBy(_turn_order())
    running_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    end_offset = F.sum(F.length("head") + F.length("body") + 1).over(running_window) - 1
    segment = F.struct("end", F.concat("head", "body", F.lit("\n")).alias("text"))
    loss_span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return (
        rendered.withColumn("end", end_offset.cast("int"))
        .groupBy(example_key)
        .agg(
            F.array_join(F.sort_array(F.collect_list(segment))["text"], "").alias(
                "text"
            ),
            F.sort_array(F.collect_list(F.when(is_assistant, loss_span))).alias(
                "loss_spans"
            ),
            F.count("*").alias("n_turns"),
            F.sum(F.when(is_assistant, F.length("body"))).alias("n_loss_chars"),
        )
    )


def _split_conversations(turns: DataFrame, max_chars: int | None) -> DataFrame:
    """Assign turns to parts and colocate each `part`. Only oversized conversations are sorted."""
    if max_chars is None:
        return turns.repartition("conv_id").withColumn("part", F.lit(0))

    turn_size = F.length("text") + F.zeroifnull(F.length("speaker")) + _CHARS_PER_TURN
    keyed_turns = turns.withColumn("conversation", null_safe_join_key("conv_id"))
    sizes = keyed_turns.groupBy("conversation").agg(F.sum(turn_size).alias("chars"))
    oversized = materialize(
        sizes.filter(F.col("chars") > max_chars).select("conversation")
    )

    # Compute one range-partitioned running total over all oversized conversations, then subtract
    # each conversation's start offset.
    with_offsets = materialize(
        with_running_totals(
            lookup(keyed_turns, oversized, "conversation", "left_semi").distinct(),
            ["conversation", *_turn_order()],
            {"through": turn_size},
        ).withColumn("before", F.col("through") - turn_size)
    )
    start_offsets = with_offsets.groupBy("conversation").agg(
        F.min("before").alias("origin")
    )
    part = F.floor((F.col("before") - F.col("origin")) / max_chars).cast("int")
    split = lookup(with_offsets, start_offsets, "conversation").select(
        *turns.columns, part.alias("part")
    )
    unsplit = lookup(keyed_turns, oversized, "conversation", "left_anti")
    return split.union(unsplit.select(*turns.columns, F.lit(0))).repartition(
        "conv_id", "part"
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc_nulls_last("speaker"), F.asc("text")]
