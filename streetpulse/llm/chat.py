"""Format conversations for training with a lossless chat template that prevents message text from injecting turns.

A turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. In the text, ``<|`` is escaped with a
backslash between its two characters, and sequences that already look escaped get one more. Roles are URL-encoded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streetpulse.llm.reply_trees import select_best_paths

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_conversations(
    messages: DataFrame,
    branches: int = 1,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 10_000,
) -> DataFrame:
    """Format each path chosen by ``select_best_paths``. See that function for how malformed messages are handled.

    Rows have ``conv_id``, ``leaf_id``, ``branch``, ``path_score``, ``part``, the ``formatted`` text and ``loss_mask``.
    The mask lists the text spans of turns in ``loss_roles``, as end-exclusive code point offsets. A null role or text
    is treated as empty. Each path yields one row, unless it exceeds ``part_turns`` turns. It is then split into parts,
    numbered from 0, whose texts concatenate to the full conversation.
    """
    header = F.concat(
        F.lit(TURN_START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n")
    )
    body = escape(F.coalesce("text", F.lit("")))
    running_window = (
        Window.partitionBy("leaf_id", "part")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.struct((F.col("end") - F.col("body_chars")).alias("start"), "end")
    return (
        select_best_paths(messages, branches)
        .withColumn("part", F.expr(f"depth DIV {part_turns}"))
        .withColumns(
            {
                "turn": F.concat(header, body, F.lit(TURN_END)),
                "body_chars": F.length(body),
            }
        )
        .withColumn("end", F.sum(F.length("turn")).over(running_window) - len(TURN_END))
        .groupBy("conv_id", "leaf_id", "branch", "path_score", "part")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("depth", "turn")))["turn"], ""
            ).alias("formatted"),
            F.sort_array(
                F.collect_list(F.when(F.col("role").isin(*loss_roles), span))
            ).alias("loss_mask"),
        )
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns, each with a ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = F.url_decode(F.substring_index(turn, "\n", 1))
        return F.struct(
            role.alias("role"),
            unescape(F.substr(turn, F.instr(turn, "\n") + 1)).alias("text"),
        )

    return F.transform(
        F.regexp_extract_all(
            formatted, F.lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"), 1
        ),
        parse_turn,
    )


def extract_trainable_text(formatted: Column, loss_mask: Column) -> Column:
    """Return the text covered by ``loss_mask``, unescaped and concatenated without a separator."""
    parts = F.transform(
        loss_mask,
        lambda span: unescape(
            F.substr(formatted, span.start + 1, span.end - span.start)
        ),
    )
    return F.array_join(parts, "")
