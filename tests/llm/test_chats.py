"""Tests for chat deduplication and template rendering. All conversations are synthetic."""

from random import Random

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows
from tillwise.llm.chats import ChatTemplate, format_chats
from tillwise.llm.queries import TABLE_SCHEMAS
from tillwise.operators.ordering import MIN_SLICE_ROWS


def test_drops_duplicate_and_prefix_conversations(spark):
    rng = Random(1)
    turns = [("user", "a"), ("assistant", "a"), ("user", ""), ("use", "ra")]
    chats = [rng.choices(turns, [4, 4, 1, 1], k=rng.randint(1, 6)) for _ in range(300)]
    rows = [
        (conv_id, conv_id + 3 * i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    expected = [
        (
            conv_id,
            len(chat),
            chats.count(chat),
            "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat),
        )
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id
        and not any(other[: len(chat)] == chat != other for other in chats)
    ]
    df = spark.createDataFrame(
        rng.sample(rows + rows[:50], len(rows) + 50), TABLE_SCHEMAS["conversations"]
    )
    assert_same_rows(
        format_chats(with_conflicting_columns(df)).drop("loss_spans"), expected
    )


def test_renders_text_and_loss_spans_with_null_fields(spark):
    rows = [
        (1, None, "bot", "last"),
        (1, -1, None, "😀"),
        (1, 0, "bot", None),
        (None, 0, "bot", "of nobody"),
    ]
    template = ChatTemplate(
        before_role="",
        before_text=": ",
        after_text=".",
        after_turn=" ",
        learned_role="bot",
    )
    (chat,) = format_chats(
        spark.createDataFrame(rows, TABLE_SCHEMAS["conversations"]), template
    ).collect()
    assert chat.text == "unknown: 😀. bot: . bot: last. "
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [".", "last."]


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
    ]
    (chat,) = format_chats(
        spark.createDataFrame(rows, TABLE_SCHEMAS["conversations"])
    ).collect()
    assert chat[:3] == (1, 2, 2)


def test_conversation_spanning_multiple_tasks_stays_intact(spark):
    length = 6 * MIN_SLICE_ROWS
    turns_df = spark.range(2 * length - 1).selectExpr(
        f"id div {length} AS conv_id",
        f"id % {length} AS turn",
        "'assistant' AS role",
        f"string(id % {length}) AS text",
    )
    (chat,) = format_chats(turns_df).collect()
    assert chat[:3] == (0, length, 1)
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        f"{turn}<|im_end|>" for turn in range(length)
    ]
