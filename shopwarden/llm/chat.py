"""Format conversations as training text with a loss mask, and parse them back. Uses Spark SQL only.

The template is

    <turn>user<say>first text<more>second text</turn>
    <turn>assistant<say>answer</turn>

Consecutive rows with the same role are merged into one turn, with `<more>` between their texts, so every row can
be recovered. Control tokens inside a role or text are escaped by inserting a backslash after the `<`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike, column, alias_columns, record
from shopwarden.llm.frames import (
    string_or_empty,
    evaluate_once,
    broadcast_if_small,
    staged,
)
from shopwarden.operators.ordering import OrderedGroups

OPEN = "<turn>"
SAY = "<say>"
MORE = "<more>"
CLOSE = "</turn>\n"

# Matches what follows the `<` of a control token, including one that has been escaped any number of times.
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:/?turn|say|more)>)"


def escape(text: ColumnLike) -> Column:
    return F.regexp_replace(text, f"<{_CONTROL_TOKEN_LOOKAHEAD}", r"<\\")


def unescape(text: ColumnLike) -> Column:
    return F.regexp_replace(text, rf"<\\{_CONTROL_TOKEN_LOOKAHEAD}", "<")


def _merge_into_turns(rows: Column) -> Column:
    """Merge consecutive sorted rows with the same role into turns, each with a `role` and its `texts`."""

    def merge_row(turns: Column, row: Column) -> Column:
        last_turn = F.get(turns, F.size(turns) - 1)
        extended_turn = record(
            role=row["role"], texts=F.concat(last_turn["texts"], F.array(row["text"]))
        )
        new_turn = record(role=row["role"], texts=F.array(row["text"]))
        merged_turns = F.concat(
            F.slice(turns, 1, F.size(turns) - 1), F.array(extended_turn)
        )
        return F.when(last_turn["role"] == row["role"], merged_turns).otherwise(
            F.concat(turns, F.array(new_turn))
        )

    return F.aggregate(
        rows,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        merge_row,
    )


def _turn_prefix(turn: Column, is_continuation: Column) -> Column:
    return F.when(is_continuation, MORE).otherwise(
        F.concat(F.lit(OPEN), turn["role"], F.lit(SAY))
    )


def _render_turns(turns: Column) -> Column:
    def render_turn(turn: Column, index: Column) -> Column:
        prefix = _turn_prefix(turn, (index == 0) & F.isnotnull("open_role"))
        suffix = F.when(
            (index == F.size(turns) - 1) & F.col("stays_open"), ""
        ).otherwise(CLOSE)
        return F.concat(prefix, F.array_join(turn["texts"], MORE), suffix)

    return F.array_join(F.transform(turns, render_turn), "")


def _loss_spans(turns: Column, trained_role: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        def add_text(state: Column, text: Column) -> Column:
            with_span = F.concat(
                state["spans"],
                F.array(record(start=state["at"], length=F.length(text))),
            )
            spans = F.when(turn["role"] == trained_role, with_span).otherwise(
                state["spans"]
            )
            return record(at=state["at"] + F.length(text) + len(MORE), spans=spans)

        def close_turn(state: Column) -> Column:
            return record(at=state["at"] + len(CLOSE) - len(MORE), spans=state["spans"])

        prefix = _turn_prefix(turn, (acc["at"] == 0) & F.isnotnull("open_role"))
        after_prefix = record(at=acc["at"] + F.length(prefix), spans=acc["spans"])
        return F.aggregate(turn["texts"], after_prefix, add_text, close_turn)

    initial_state = record(
        at=F.lit(0), spans=F.array().cast("array<struct<start:int,length:int>>")
    )
    return F.aggregate(turns, initial_state, add_turn)["spans"]


def _group_whole_conversations(df: DataFrame) -> DataFrame:
    part_cols = alias_columns(
        part=F.lit(0).cast("long"),
        open_role=F.lit(None).cast("string"),
        stays_open=F.lit(False),
    )
    grouped_df = df.groupBy("chat").agg(F.collect_list("row").alias("rows"))
    return grouped_df.select("*", *part_cols, F.lit(True).alias("is_whole"))


def _split_conversations(df: DataFrame, rows_per_part: int) -> DataFrame:
    """Split each conversation by rank into parts of up to `rows_per_part` rows.

    No task sorts a whole conversation, even if all its rows are identical. The first and last row of each part
    are replicated to the adjacent parts to detect turns that cross a part boundary.
    """
    ordering = OrderedGroups(["chat"], ["row", "origin"])
    ranked_df = ordering.numbered(
        df.withColumn("origin", F.spark_partition_id()), "rank"
    )
    min_part, own_part, max_part = (
        F.call_function("div", F.col("rank") + offset, F.lit(rows_per_part))
        for offset in (-2, -1, 0)
    )
    role = F.col("row.role")
    is_own_part = own_part == F.col("part")
    prev_role, next_role = (
        F.max(F.when(own_part == F.col("part") + offset, role)) for offset in (-1, 1)
    )
    first_role, last_role = (
        agg_fn(role, F.when(is_own_part, F.col("rank")))
        for agg_fn in (F.min_by, F.max_by)
    )
    boundary_cols = alias_columns(
        open_role=F.when(prev_role == first_role, first_role),
        stays_open=next_role.eqNullSafe(last_role),
    )
    return (
        ranked_df.withColumn("part", F.explode(F.sequence(min_part, max_part)))
        .groupBy("chat", "part")
        .agg(
            F.collect_list(F.when(is_own_part, F.col("row"))).alias("rows"),
            *boundary_cols,
            F.lit(False).alias("is_whole"),
        )
        .filter(F.size("rows") > 0)
    )


def format_chats(
    df: DataFrame, *, trained_role: str = "assistant", rows_per_part: int = 512
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as training text. `turn` is used only for ordering.

    Returns `conv_id`, `part`, `formatted`, `n_merged_turns` (turns that start in the part), `loss_spans` (zero-based
    `start` and `length`, in code points, of each `trained_role` text), `open_role` and `is_whole`. A conversation of
    up to `rows_per_part` rows stays whole, and its texts are shuffled once. A longer one is split into parts of that
    size. Concatenating the parts in order gives exactly the unsplit output: a turn can continue into the next part,
    whose `open_role` then holds the turn's role.

    Null roles and texts are treated as empty strings. Rows are ordered by turn (nulls first), then by role and text;
    duplicates are kept. Rows with a null `conv_id` form one conversation. Texts are never split or truncated. Other
    columns are ignored, and empty input returns no rows.
    """
    row = record(
        turn="turn", role=string_or_empty("role"), text=string_or_empty("text")
    )
    df = df.select(*alias_columns(chat=F.struct("conv_id"), row=row))
    row_counts_df = df.groupBy(F.xxhash64("chat").alias("long_chat")).count()
    long_chats_df = staged(
        row_counts_df.filter(F.col("count") > rows_per_part).select("long_chat")
    )
    if long_chats_df.isEmpty():
        parts_df = _group_whole_conversations(df)
    else:
        long_chats_df = broadcast_if_small(long_chats_df)
        is_long = F.xxhash64("chat") == F.col("long_chat")
        parts_df = _group_whole_conversations(
            df.join(long_chats_df, is_long, "left_anti")
        )
        parts_df = parts_df.unionByName(
            _split_conversations(
                df.join(long_chats_df, is_long, "left_semi"), rows_per_part
            )
        )

    def escape_row(row: Column) -> Column:
        return record(role=escape(row["role"]), text=escape(row["text"]))

    def build_sample(turns: Column) -> Column:
        spans = _loss_spans(turns, escape(F.lit(trained_role)))
        n_started_turns = F.size(turns) - F.isnotnull("open_role").cast("int")
        return record(
            formatted=_render_turns(turns),
            n_merged_turns=n_started_turns,
            loss_spans=spans,
        )

    return parts_df.select(
        "chat.conv_id",
        "part",
        F.inline(
            F.array(
                evaluate_once(
                    _merge_into_turns(F.transform(F.sort_array("rows"), escape_row)),
                    build_sample,
                )
            )
        ),
        "open_role",
        "is_whole",
    )


def parse_rows(formatted: ColumnLike, open_role: ColumnLike | None = None) -> Column:
    """Parse formatted text into the `role` and `text` of each source row, in order. Pass `open_role` for a part."""
    if open_role is not None:
        with_prefix = F.concat(
            F.lit(OPEN),
            escape(open_role),
            F.lit(SAY),
            F.substr(formatted, F.lit(len(MORE) + 1)),
        )
        formatted = F.when(F.isnull(open_role), column(formatted)).otherwise(
            with_prefix
        )

    def parse_turn(header_and_body: Column) -> Column:
        role = unescape(F.substr(header_and_body[0], F.lit(len(OPEN) + 1)))
        return F.transform(
            F.split(header_and_body[1], MORE),
            lambda text: record(role=role, text=unescape(text)),
        )

    turns = F.array_remove(F.split(formatted, CLOSE), "")
    return F.flatten(
        F.transform(turns, lambda turn: evaluate_once(F.split(turn, SAY), parse_turn))
    )


def extract_loss_texts(formatted: ColumnLike, spans: ColumnLike) -> Column:
    """Return the unescaped texts covered by the loss mask."""
    return F.transform(
        spans,
        lambda span: unescape(
            column(formatted).substr(span["start"] + 1, span["length"])
        ),
    )
