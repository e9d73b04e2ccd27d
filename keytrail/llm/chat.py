"""Convert the event log of a chat service into training text with a loss mask.

Each event (``EVENT_SCHEMA``) belongs to one message of a conversation, and ``seq`` defines the event order.

========== ===========================================================
kind       effect on the message
========== ===========================================================
message    creates it, with a role and optional text
delta      appends streamed text
edit       replaces its text
regenerate discards its text, for new deltas to follow
delete     removes it, unless a message, edit or regenerate follows
========== ===========================================================

The log is partitioned by conversation, and long conversations are split into *parts* with a fixed number of turns.
Replay and rendering therefore share one shuffle, and no task or row has to hold an arbitrarily long conversation.
"""

import re
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytrail.llm.rows import text_or_empty
from keytrail.session import materialize

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 256

_PART_KEY = ("conv_id", "part")
_MESSAGE_KEY = (*_PART_KEY, "turn", "message_id")
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)


def events_from_turns(conversations: DataFrame) -> DataFrame:
    """Convert completed turns (conv_id, turn, role, text) to an event log with one message per row, keeping duplicates.

    Rows of the same turn are ordered by role and then text, treating null as empty. The result is already
    partitioned by part, so replaying it needs no additional shuffle.
    """
    column_types = {
        "conv_id": "long",
        "turn": "long",
        "role": "string",
        "text": "string",
    }
    turns = conversations.select(
        *(F.col(name).cast(data_type) for name, data_type in column_types.items())
    )
    turn_window = Window.partitionBy(*_PART_KEY, "turn").orderBy(
        text_or_empty("role"), text_or_empty("text")
    )
    return (
        turns.repartition("conv_id", _part_number())
        .withColumn("part", _part_number())
        .withColumn("message_id", F.row_number().over(turn_window).cast("long"))
        .selectExpr(
            "conv_id",
            "turn",
            "message_id",
            "0L AS seq",
            "'message' AS kind",
            "role",
            "text",
        )
    )


def split_by_length(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into conversations that fit entirely in part 0 and all others. Id comparison is null-safe.

    Only the latter, typically very few, need another shuffle to combine their parts.
    """
    part_keys = events.filter(~_part_number().eqNullSafe(0)).select(
        "conv_id", F.explode(F.array(F.lit(0), _part_number()))
    )
    long_parts = materialize(
        part_keys.toDF("conv_id", "part").distinct(), "parts"
    ).alias("long")
    is_long = F.expr("event.conv_id <=> long.conv_id") & _part_number().eqNullSafe(
        F.col("long.part")
    )
    short_df, long_df = (
        events.alias("event").join(long_parts, is_long, how)
        for how in ("left_anti", "left_semi")
    )
    return short_df, long_df


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay an event log and return the final messages: (conv_id, part, turn, message_id, role, text).

    Redelivered events are deduplicated, and events with a null or unknown kind are ignored. A null ``seq`` sorts
    first. Ties on ``seq`` put deltas last, then sort by kind, role and text. The latest non-null role is used.
    A null role or text becomes empty, and null ids are grouped together. A null turn belongs to a null part.
    """
    is_delta = F.col("kind") == "delta"
    sort_key = F.struct("seq", is_delta, "kind", "role", "text")
    message_window = Window.partitionBy(*_MESSAGE_KEY).orderBy("order")
    full_window = message_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_reset = F.max(F.when(~is_delta, F.col("step"))).over(full_window)
    return (
        events.filter(F.col("kind").isin(*EVENT_KINDS))
        .select("conv_id", "turn", "message_id", "kind", sort_key.alias("order"))
        .withColumn("part", _part_number(turns_per_part))
        .repartition(*_PART_KEY)
        .withColumns(
            {
                "step": F.row_number().over(message_window),
                "first_delivery": F.rank().over(message_window),
            }
        )
        .filter("step = first_delivery")
        .withColumns(
            {
                "last_reset": last_reset,
                "role": F.last("order.role", ignorenulls=True).over(full_window),
            }
        )
        .filter("step >= coalesce(last_reset, 0)")
        .groupBy(*_MESSAGE_KEY, "role")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("step", "order.text")))["text"], ""
            ).alias("text"),
            F.bool_or(F.col("kind") == "delete").alias("deleted"),
        )
        .filter("NOT deleted")
        .select(*_MESSAGE_KEY, text_or_empty("role").alias("role"), "text")
    )


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render the messages from ``replay_events`` as one row (conv_id, part, n_turns, text, loss_spans) per part.

    Turns are formatted as ``<|im_start|>role\\ntext<|im_end|>\\n`` and ordered by turn and message id. A conversation
    is the concatenation of its parts in order, with the null part last. ``loss_spans`` holds the zero-based start
    and length, in code points, of each ``trained_role`` text. Texts and roles are escaped so that they cannot
    inject turn delimiters: see ``escape`` and ``parse``.
    """
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    running_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("turn", "message_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.length("content").cast("long")
    span = F.struct(
        (F.col("end") - len(TURN_END) - length).alias("start"), length.alias("length")
    )
    return (
        messages.withColumn("content", escape(F.col("text")))
        .withColumn("rendered", F.concat(header, "content", F.lit(TURN_END)))
        .withColumn("end", F.sum(F.length("rendered")).over(running_window))
        .groupBy(*_PART_KEY)
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("end", "rendered")))["rendered"],
                "",
            ).alias("text"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == trained_role, span))
            ).alias("loss_spans"),
        )
    )


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` that is followed by zero or more backslashes and a ``|``."""
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(?=\\*+\|)", "<", text)


def parse(rendered: str) -> list[tuple[str, str]]:
    """Parse a rendered part into one (role, text) pair per turn."""
    return [
        (unquote_plus(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(rendered)
    ]


def _part_number(turns_per_part: int = TURNS_PER_PART) -> Column:
    return F.expr(f"turn DIV {turns_per_part}")
