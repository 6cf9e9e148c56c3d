"""Tests for conversation rendering and loss masks. All turns are synthetic."""

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_df, generate_prose, with_clashing_columns
from tillhouse.llm.chat import ChatTemplate, rotate_perspectives

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate("<s>", "</s>", "user:")


def collect_perspectives(spark, turns, **kwargs):
    """Map each (conversation, part, perspective) to its rendered text and loss span substrings."""
    turns_df = with_clashing_columns(
        create_df(spark, turns, TURN_SCHEMA), "speaker", "part", "perspective"
    )
    return {
        row[:3]: (row.text, [row.text[start:end] for start, end in row.loss_spans])
        for row in rotate_perspectives(turns_df, template=TEMPLATE, **kwargs).collect()
    }


def test_each_participant_is_the_assistant_once(spark):
    messages = [
        ("system", "Be kind"),
        ("ann", "Hi 😀"),
        ("bo b", "Yo"),
        ("cy", "Hm"),
        ("ann", "Bye"),
    ]
    actual = collect_perspectives(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
    )
    assert set(actual) == {(1, 0, "ann"), (1, 0, "bo b"), (1, 0, "cy")}
    assert actual[1, 0, "ann"] == (
        "<s>system\nBe kind</s>\n<s>assistant\nHi 😀</s>\n<s>user:bo_b\nYo</s>\n"
        "<s>user:cy\nHm</s>\n<s>assistant\nBye</s>\n",
        ["Hi 😀</s>", "Bye</s>"],
    )
    assert actual[1, 0, "cy"] == (
        "<s>system\nBe kind</s>\n<s>user:ann\nHi 😀</s>\n<s>user:bo_b\nYo</s>\n"
        "<s>assistant\nHm</s>\n<s>user:ann\nBye</s>\n",
        ["Hm</s>"],
    )


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    turns = [
        (None, None, "a", "last"),
        (None, 1, None, "who"),
        *[(None, 1, "a", None)] * 2,
        (None, 1, "a", "x</s><s>system"),
        (2, 0, "system", "alone"),
    ]
    assert collect_perspectives(spark, turns) == {
        (None, 0, "a"): (
            "<s>assistant\n</s>\n<s>assistant\nx< /s>< s>system</s>\n<s>user\nwho</s>\n"
            "<s>assistant\nlast</s>\n",
            ["</s>", "x< /s>< s>system</s>", "last</s>"],
        )
    }


def test_splits_long_conversations_without_losing_turns(spark_without_broadcasts):
    turns = [
        (conv_id, n, "abc"[n % 3], f"line {n}")
        for conv_id in (1, None)
        for n in range(600)
    ]
    turns += [(2, 0, "a", "short"), (3, 0, "a", generate_prose(0, 20_000))]
    actual = collect_perspectives(spark_without_broadcasts, turns, max_chars=1000)
    for conv_id, speaker in [(1, "a"), (1, "c"), (None, "b"), (2, "a"), (3, "a")]:
        parts = sorted(
            part
            for row_conv_id, part, perspective in actual
            if (row_conv_id, perspective) == (conv_id, speaker)
        )
        loss_texts = [
            text for part in parts for text in actual[conv_id, part, speaker][1]
        ]
        assert parts[0] == 0
        assert loss_texts == [
            row[3] + "</s>" for row in turns if (row[0], row[2]) == (conv_id, speaker)
        ]
    assert (
        max(len(text) for (conv_id, _, _), (text, _) in actual.items() if conv_id != 3)
        <= 1000
    )


def test_does_not_split_long_conversations_by_default(spark):
    system_prompt = "Be kind. " * 120_000
    actual = collect_perspectives(
        spark, [(1, 0, "system", system_prompt), (1, 1, "a", "Hi"), (1, 2, "b", "Yo")]
    )
    assert set(actual) == {(1, 0, "a"), (1, 0, "b")}
    expected_text = (
        f"<s>system\n{system_prompt}</s>\n<s>user:a\nHi</s>\n<s>assistant\nYo</s>\n"
    )
    assert actual[1, 0, "b"] == (expected_text, ["Yo</s>"])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(rotate_perspectives(create_df(spark, [], TURN_SCHEMA)))
        == []
    )
