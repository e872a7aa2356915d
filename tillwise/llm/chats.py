"""Convert chat logs to training texts using only built-in DataFrame functions.

A service that logs the full history with every request stores one snapshot of a conversation per exchange. Training on
all snapshots would oversample early turns, so only conversations that are not a prefix of a longer one are rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    flatten,
    isnull,
    length,
    lit,
    md5,
    sha2,
    struct,
    substring,
    when,
    zeroifnull,
)

from tillwise.operators.joins import lookup_join
from tillwise.operators.ordering import SlicedOrder
from tillwise.session import materialize

TURN_SORT_COLUMNS = ["unnumbered", "turn", "digest"]
HASH_LANES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn's role and text (ChatML by default), and the role the model is trained on."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>"
    after_turn: str = "\n"
    learned_role: str = "assistant"
    missing_role: str = "unknown"


def format_chats(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Deduplicate and render the maximal conversations in ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``n_turns``, ``n_copies`` (the number of identical conversations, of which the smallest id is
    kept), ``text`` and ``loss_spans``. Each span is a 0-based, end-exclusive code point range covering the text and end
    marker of a ``learned_role`` turn.

    Turns are compared by role and text. Turn numbers are only used for sorting, with nulls last and ties broken by a
    hash. Duplicate rows count once, null text is treated as empty, and rows with a null ``conv_id`` are dropped.
    """
    role = coalesce("role", lit(template.missing_role))
    text = coalesce("text", lit(""))
    turns_df = turns_df.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        zeroifnull("turn").alias("turn"),
        md5(concat_ws(":", length(role), role, text)).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )
    turn_keys_df = materialize(
        turns_df.select("conv_id", *TURN_SORT_COLUMNS).distinct()
    )
    order = SlicedOrder.of(
        turn_keys_df,
        ["conv_id"],
        TURN_SORT_COLUMNS,
        row_id=["conv_id", *TURN_SORT_COLUMNS],
    )
    maximal_df = materialize(_find_maximal_conversations(turn_keys_df, order))
    maximal_turns_df = lookup_join(
        turns_df, maximal_df.select("conv_id"), ["conv_id"], "left_semi"
    ).distinct()
    return maximal_df.join(_render_chats(maximal_turns_df, order, template), "conv_id")


def _find_maximal_conversations(
    turn_keys_df: DataFrame, order: SlicedOrder
) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for conversations that are not a proper prefix of another.

    Uses an additive rolling hash: each turn contributes a 120-bit hash of its content and position, so a running total
    gives the hash of every prefix, regardless of conversation length.
    """
    turn_hash = sha2(concat_ws(":", "n_turns", "digest"), 256)
    increments = {
        f"{lane}_step": conv(
            substring(turn_hash, 1 + 15 * lane_index, 15), 16, 10
        ).cast("decimal(19,0)")
        for lane_index, lane in enumerate(HASH_LANES)
    }
    numbered_df = order.row_number(turn_keys_df, "n_turns").withColumns(increments)
    prefixes_df = materialize(
        order.running_totals(
            numbered_df, **{lane: col(f"{lane}_step") for lane in HASH_LANES}
        )
    )

    conversations_df = prefixes_df.groupBy("conv_id").agg(
        *(F.max(name).alias(name) for name in ("n_turns", *HASH_LANES))
    )
    deduped_df = conversations_df.groupBy("n_turns", *HASH_LANES).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes_df = prefixes_df.select(
        *((col(lane) - col(f"{lane}_step")).alias(lane) for lane in HASH_LANES)
    ).distinct()
    return deduped_df.join(proper_prefixes_df, list(HASH_LANES), "left_anti").select(
        "conv_id", "n_turns", "n_copies"
    )


def _render_chats(
    turns_df: DataFrame, order: SlicedOrder, template: ChatTemplate
) -> DataFrame:
    body = concat("text", lit(template.after_text))
    header = concat(lit(template.before_role), "role", lit(template.before_text))
    rendered_turn = concat(header, body, lit(template.after_turn))
    end = col("so_far") - len(template.after_turn)
    span = struct((end - length(body)).alias("start"), end.alias("end"))
    spans = array_compact(array(when(col("role") == template.learned_role, span)))

    def concat_segments(segments: Column) -> Column:
        text = array_join(segments["text"], "").alias("text")
        return struct(text, flatten(segments["loss_spans"]).alias("loss_spans"))

    offsets_df = order.running_totals(turns_df, so_far=length(rendered_turn))
    chats_df = order.fold(
        offsets_df,
        "chat",
        struct(rendered_turn.alias("text"), spans.alias("loss_spans")),
        concat_segments,
    )
    return chats_df.select("conv_id", "chat.*")
