"""Split conversations into length-bounded training windows with loss masks.

Each turn is formatted as ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``. To prevent special token
injection, any ``<`` followed by zero or more backslashes and ``|`` is escaped with an extra
backslash, and roles are URL-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorcost.llm.columns import running, with_column_no_inline
from floorcost.llm.corpus import checkpoint
from floorcost.operators.joins import lookup_join
from floorcost.operators.ordered import add_window_columns

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Per-turn template overhead: two special tokens, the role and two newlines.
TEMPLATE_TOKENS = 5


def escape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def estimate_tokens(text: Column) -> Column:
    """Count one token per 1-4 letters, 1-3 digits or other non-whitespace character."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\p{N}{1,3}|\S"))


def build_chat_windows(
    conversations: DataFrame,
    max_tokens: int = 1024,
    history_tokens: int = 256,
    history_turns: int = 2,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Build formatted windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Every turn is new in exactly one window, and turns are never split. Later windows are prefixed
    with the conversation's system prompt and as many of the last ``history_turns`` turns as fit
    within ``history_tokens`` and ``max_tokens``. ``count_tokens`` receives a turn's escaped text,
    but may instead return an input column containing exact token counts.

    Each window has ``conv_id``; ``first_turn``, the 1-based position of its first new turn;
    ``text``; ``n_repeated``, the number of repeated turns; ``n_tokens``; ``over_budget``, true only
    when a single turn plus the system prompt exceeds ``max_tokens``; and ``loss_spans``, the
    ``start`` and exclusive ``end`` code point offsets of each new assistant message.

    Null roles and text are treated as empty strings, and null IDs form one conversation. Null turn
    numbers sort last, with ties broken by role and then by the text's SHA-256. Duplicate rows are
    kept as separate turns. Other columns are ignored, and empty input produces no windows.
    """
    if not 0 <= history_tokens < max_tokens or history_turns < 0:
        raise ValueError(
            "history must not be negative and must leave room within max_tokens"
        )
    turns = _index_turns(conversations, count_tokens)
    spans = _compute_window_spans(turns, max_tokens, history_tokens)

    min_position = F.greatest(F.col("first_turn") - history_turns, F.lit(1))
    positions = F.array_union(
        F.array(F.lit(1).cast("long")), F.sequence(min_position, "last_turn")
    )
    candidate_turns = lookup_join(
        spans.withColumn("position", F.explode(positions)),
        turns,
        ["conv_id", "position"],
        nulls_match=True,
    )
    selected_turns = candidate_turns.filter(
        F.col("is_system") | (F.col("start") >= F.col("history_start"))
    )
    return _render_windows(selected_turns, max_tokens)


def _index_turns(
    conversations: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Return escaped turns with their ``position`` and ``start`` and ``end`` token offsets."""
    text = F.coalesce("text", F.lit(""))
    token_count = (
        F.coalesce(count_tokens(escape_special_tokens(text)), F.lit(0))
        + TEMPLATE_TOKENS
    )
    turns = conversations.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.sha2(text, 256).alias("digest"),
        escape_special_tokens(text).alias("body"),
        token_count.alias("tokens"),
    )
    order = [F.asc_nulls_last("turn"), "role", "digest"]
    return checkpoint(
        add_window_columns(turns, ["conv_id"], order, sums=["tokens"]).select(
            "conv_id",
            "position",
            "role",
            "body",
            "tokens",
            (F.col("tokens_running") - F.col("tokens")).alias("start"),
            F.col("tokens_running").alias("end"),
            ((F.col("position") == 1) & (F.col("role") == "system")).alias("is_system"),
        )
    )


def _compute_window_spans(
    turns: DataFrame, max_tokens: int, history_tokens: int
) -> DataFrame:
    """Compute each window's range of new turns and the earliest token offset for its history.

    Turns are bucketed by their end token offset. Every bucket after the first reserves part of the
    token budget for history and the system prompt. If a bucket's first turn starts so far before
    the bucket boundary that the window would overflow, that turn gets its own window.
    """
    system_prompts = turns.filter("is_system").select(
        "conv_id", F.col("tokens").alias("system_tokens")
    )
    system_tokens = F.coalesce("system_tokens", F.lit(0))
    stride = F.greatest(max_tokens - history_tokens - system_tokens, F.lit(1))
    bucket = F.greatest(F.ceil((F.col("end") - max_tokens) / stride), F.lit(0))
    bucketed_turns = lookup_join(
        turns, system_prompts, "conv_id", "left", nulls_match=True
    ).withColumns(
        {
            "cell": bucket,
            "room": max_tokens - F.when(bucket > 0, system_tokens).otherwise(0),
        }
    )
    bucket_window = Window.partitionBy("conv_id", "cell")
    is_first_in_bucket = F.col("position") == F.min("position").over(bucket_window)
    needs_own_window = is_first_in_bucket & (
        F.sum("tokens").over(bucket_window) > F.col("room")
    )
    history_budget = F.greatest(
        F.least(F.min("room") - F.sum("tokens"), F.lit(history_tokens)), F.lit(0)
    )
    return (
        bucketed_turns.withColumn("alone", needs_own_window)
        .groupBy("conv_id", "cell", "alone")
        .agg(
            F.min("position").alias("first_turn"),
            F.max("position").alias("last_turn"),
            (F.min("start") - history_budget).alias("history_start"),
        )
    )


def _render_windows(selected_turns: DataFrame, max_tokens: int) -> DataFrame:
    is_new = F.col("position") >= F.col("first_turn")
    formatted_turn = F.concat(
        F.lit(TURN_START), F.url_encode("role"), F.lit("\n"), "body", F.lit(TURN_END)
    )
    loss_length = F.when(is_new & (F.col("role") == "assistant"), F.length("body"))
    turn = F.struct(
        "position", formatted_turn.alias("text"), loss_length.alias("learned")
    )
    windows = selected_turns.groupBy("conv_id", "first_turn").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.count_if(~is_new).cast("int").alias("n_repeated"),
        F.sum("tokens").alias("n_tokens"),
    )
    end_offsets = running(
        F.transform("turns.text", lambda text: F.length(text)), lambda a, b: a + b
    )

    def build_loss_span(length: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        return F.when(
            length > 0, F.struct((end - length).alias("start"), end.alias("end"))
        )

    return windows.select(
        "conv_id",
        "first_turn",
        F.array_join("turns.text", "").alias("text"),
        "n_repeated",
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_budget"),
        F.array_compact(
            F.zip_with("turns.learned", end_offsets, build_loss_span)
        ).alias("loss_spans"),
    )


def parse_turns(window_text: Column) -> Column:
    """Parse a formatted window into the original ``role`` and ``text`` of each turn."""

    def parse_turn(formatted_turn: Column) -> Column:
        header = F.substring_index(formatted_turn, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        text = unescape_special_tokens(F.substr(formatted_turn, F.length(header) + 2))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.array_remove(F.split(window_text, re.escape(TURN_END)), ""), parse_turn
    )


def compute_round_trip_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation digests of the turns and loss span text in ``windows``.

    Digests are derived from the formatted text to verify that nothing is lost or duplicated.
    SHA-256 does not support partial aggregation, so each conversation must fit in a single row.
    """
    windows = with_column_no_inline(windows, "text", F.col("text"))
    new_turns = F.filter(
        parse_turns(F.col("text")), lambda _, index: index >= F.col("n_repeated")
    )
    serialized_turns = F.transform(
        new_turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    span_texts = F.transform(
        "loss_spans",
        lambda span: unescape_special_tokens(
            F.substr("text", span.start + 1, span.end - span.start)
        ),
    )
    window = F.struct(
        "first_turn", serialized_turns.alias("turns"), span_texts.alias("masked")
    )
    conversations = windows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(window)).alias("windows"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    turns = F.flatten("windows.turns")
    loss_text = F.array_join(F.flatten("windows.masked"), "")
    return conversations.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("windows").cast("long").alias("n_windows"),
    )
