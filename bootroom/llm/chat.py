"""Convert chat event logs to training text with a loss mask, using only Spark SQL.

A log has one row per event: ``conv_id``, ``turn`` and ``message_id`` identify a message, ``seq`` orders
its events, and ``kind``, ``role`` and ``text`` describe the event.

=============  ==========================================================
``message``    The message is sent, or starts to stream, with this text.
``delta``      This text is appended.
``edit``       The author replaces the text.
``regenerate`` The response is discarded and restarts with this text.
``delete``     The message is deleted until an event overwrites its text.
=============  ==========================================================

Conversation length is unbounded, so conversations are split into *parts* of ``TURNS_PER_PART`` turn numbers.
Nearly all fit in one part. All steps share a single shuffle of the log, by conversation and part.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    floor,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from bootroom.operators.skew import broadcast_if_small
from bootroom.sources.scratch import materialize

TURNS_PER_PART = 256

# A turn is rendered as <|role|>, a newline, its text, </s> and a newline.
ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
_TURN = r"(?s)<\|(.*?)\|>\n(.*?)</s>\n"

# Control strings of this and other common templates, as regexes: first character -> remainder.
_CONTROL_STRINGS = {"<": r"/?s>|unk>|\||</?SYS>>", r"\[": r"/?INST\]", r"\|": ">"}

_OVERWRITE_EVENTS = ("message", "edit", "regenerate", "delete")


def escape(text: Column) -> Column:
    """Escape each control string by inserting a backslash after its first character. Other text is unchanged.

    An already escaped control string gets one more backslash, so escaping is reversible.
    """
    pattern = "|".join(
        rf"{first}(?=\\*+(?:{rest}))" for first, rest in _CONTROL_STRINGS.items()
    )
    return regexp_replace(text, pattern, r"$0\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    pattern = "|".join(
        rf"(?<={first})\\(?=\\*+(?:{rest}))" for first, rest in _CONTROL_STRINGS.items()
    )
    return regexp_replace(text, pattern, "")


def resolve_messages(events: DataFrame) -> DataFrame:
    """Replay an event log to get the final state of each message.

    Returns ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    A message's text is its latest overwrite event plus any later deltas, and its role is the latest
    non-null role among its events. Events are deduplicated. Ties on ``seq`` are ordered with overwrite
    events first, then by kind, text and role; a null ``seq`` sorts first.
    Events with a null or unknown kind are ignored. Null text and missing roles become empty strings.
    Null is a valid id, and null turns form a final, null part.
    """
    valid_events = events.select(
        "conv_id", "turn", "message_id", "seq", "kind", "role", "text"
    )
    valid_events = valid_events.filter(col("kind").isin("delta", *_OVERWRITE_EVENTS))
    deduped = (
        valid_events.withColumn("part", floor(col("turn") / TURNS_PER_PART))
        .repartition("conv_id", "part")
        .distinct()
    )

    message_key = ["conv_id", "part", "turn", "message_id"]
    sort_key = struct(
        "seq", (col("kind") == "delta").alias("appends"), "kind", "text", "role"
    )
    later_events = (
        Window.partitionBy(*message_key)
        .orderBy(sort_key.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Superseded texts are never collected, so memory per message is bounded by its final text.
    flagged = deduped.withColumn(
        "stands", count_if(col("kind") != "delta").over(later_events) == 0
    )
    aggregated = flagged.groupBy(*message_key).agg(
        sort_array(collect_list(when(col("stands"), sort_key))).alias("standing"),
        F.max(when(col("role").isNotNull(), sort_key)).role.alias("role"),
    )
    return aggregated.filter("standing[0].kind != 'delete'").select(
        *message_key,
        coalesce("role", lit("")).alias("role"),
        concat_ws("", "standing.text").alias("text"),
    )


def apply_chat_template(
    messages: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Render the output of ``resolve_messages`` with the chat template, ordered by ``turn`` and ``message_id``.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``: for each message from ``trained_role``, the
    zero-based ``start`` and ``length`` of its escaped text, in code points. Concatenating the parts
    in order, without a separator, gives the full conversation.
    """
    turns = messages.withColumns(
        {
            "head": concat(lit(ROLE_START), escape(col("role")), lit(ROLE_END)),
            "body": escape(col("text")),
        }
    ).withColumn("written", concat("head", "body", lit(TURN_END)))
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "message_id")
    offset = F.sum(length("written")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct(
        (col("offset") + length("head")).alias("start"),
        length("body").cast("long").alias("length"),
    )
    return (
        turns.withColumn("offset", coalesce(offset, lit(0)))
        .groupBy("conv_id", "part")
        .agg(
            concat_ws(
                "", sort_array(collect_list(struct("offset", "written"))).written
            ).alias("text"),
            sort_array(collect_list(when(col("role") == trained_role, span))).alias(
                "loss_spans"
            ),
        )
    )


def format_chats(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Convert an event log to training text with ``resolve_messages`` and ``apply_chat_template``."""
    return apply_chat_template(resolve_messages(events), trained_role)


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of unescaped ``(role, text)`` turns."""
    roles, texts = (
        transform(regexp_extract_all(text, lit(_TURN), group), unescape)
        for group in (1, 2)
    )
    return arrays_zip(roles.alias("role"), texts.alias("text"))


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""
    return concat_ws(
        "",
        transform(
            loss_spans, lambda span: unescape(substr(text, span.start + 1, span.length))
        ),
    )


def _compute_digests(parts: Column) -> Column:
    turns_text = concat_ws("", parts.listing)
    loss_text = concat_ws("", parts.loss)
    return struct(
        sha2(turns_text, 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
    )


def audit_chats(formatted: DataFrame) -> DataFrame:
    """Parse rendered conversations and compute checksums for reconciliation with their source.

    Returns per ``conv_id``: ``n_turns``, ``turns_sha256`` (of role, newline, text and newline for
    each turn), ``loss_chars`` and ``loss_sha256`` (of ``extract_loss_text``), and ``formatted_chars``.

    Single-part conversations are hashed before the shuffle. Spark can't compute SHA-256 incrementally,
    so this check, unlike formatting, has to collect all parts of a longer conversation into one row.
    """
    multipart_ids = (
        formatted.filter("part IS DISTINCT FROM 0")
        .selectExpr("conv_id AS long_id", "true AS is_long")
        .distinct()
    )
    multipart_ids = broadcast_if_small(materialize(multipart_ids, "long-conversations"))
    parsed_part = struct(
        isnull("part").alias("last"),
        "part",
        expr(
            r"concat_ws('', transform(turns, turn -> turn.role || '\n' || turn.text || '\n')) AS listing"
        ),
        extract_loss_text(col("text"), col("loss_spans")).alias("loss"),
    )
    single_part_digests = get(
        collect_list(when(isnull("is_long"), _compute_digests(array("read_back")))), 0
    )
    multipart_digests = _compute_digests(
        sort_array(collect_list(when(col("is_long"), col("read_back"))))
    )
    return (
        formatted.join(multipart_ids, expr("conv_id <=> long_id"), "left")
        .withColumn("turns", parse_turns(col("text")))
        .withColumn("read_back", parsed_part)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            coalesce(single_part_digests, multipart_digests).alias("digests"),
            F.sum(length("text")).alias("formatted_chars"),
        )
        .select("conv_id", "n_turns", "digests.*", "formatted_chars")
    )
