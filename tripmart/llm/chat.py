"""Rebuild conversations from their event logs and render them for training, in pure SQL.

A log has ``conv_id``, an integer ``seq``, ``message_id``, ``kind``, ``role`` and ``text``:

==============  =====================================================
``message``     starts a message, with its text so far
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  discards the answer and starts it again with ``text``
``delete``      withdraws the message until it is started anew
==============  =====================================================

A turn is rendered as ``<turn>role<text>text</turn>`` and a line break. Within roles and texts, a
backslash is doubled and each of the three markers gets one after its ``<``, so no text can forge
a turn and ``parse_turns`` gives every text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.expressions import bind
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import materialize

_OPEN = "<turn>"
_TEXT = "<text>"
_CLOSE = "</turn>\n"
_RESET_KINDS = ("message", "edit", "regenerate", "delete")
# Events with the same sequence number apply in this order.
_EVENT_KINDS = ("message", "regenerate", "delta", "edit", "delete")
_EVENTS_PER_PAGE = 256


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, "<(?=/?turn>|text>)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def replay_events(events: DataFrame) -> DataFrame:
    """The final ``role`` and ``text`` of each message, at the ``seq`` of its first event.

    An event that was delivered twice counts once. Events with equal ``seq`` apply by kind, then
    by text, and those without one come last. A null kind is ``message`` and unknown kinds are
    ignored. A message has the first role that is given; null roles and texts are empty. Null is a
    value of ``conv_id`` and ``message_id`` like any other.
    """
    kind = F.coalesce("kind", F.lit("message"))
    seq = F.col("seq").cast("long")
    event = F.struct(
        seq.isNull().alias("unnumbered"),
        seq.alias("seq"),
        F.array_position(F.array(*map(F.lit, _EVENT_KINDS)), kind).alias("precedence"),
        F.coalesce("text", F.lit("")).alias("text"),
        kind.alias("kind"),
        "role",
    )
    histories = events.filter(kind.isin(*_EVENT_KINDS)).groupBy("conv_id", "message_id")
    histories = histories.agg(F.sort_array(F.collect_set(event)).alias("history"))

    history = F.col("history")
    restart = F.col("restart")
    restarts = F.transform(
        history, lambda e, n: F.when(e.kind.isin(*_RESET_KINDS), n).otherwise(0)
    )
    role = F.get(F.array_compact(history.role), 0)
    return (
        histories.withColumn("restart", F.array_max(restarts))
        .filter(history[restart].kind != "delete")
        .select(
            "conv_id",
            "message_id",
            history[0].seq.alias("seq"),
            F.coalesce(role, F.lit("")).alias("role"),
            F.array_join(F.slice(history.text, restart + 1, F.size(history)), "").alias(
                "text"
            ),
        )
    )


def _concatenate(pieces: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Join rendered pieces in order, and shift their loss spans by the bytes before them."""
    ordered = Window.partitionBy(key).orderBy(*map(F.asc_nulls_last, order))
    length = F.octet_length("formatted")
    offset = F.col("offset")
    so_far = F.sum(length).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    spans = F.transform(
        "loss_spans",
        lambda s: F.struct(
            (s.start + offset).alias("start"), (s.end + offset).alias("end")
        ),
    )
    piece = F.struct(offset, "formatted", spans.alias("loss_spans"))
    joined = pieces.withColumn("offset", so_far - length).groupBy(key)
    joined = joined.agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    return joined.select(
        *key,
        F.array_join("pieces.formatted", "").alias("formatted"),
        F.flatten("pieces.loss_spans").alias("loss_spans"),
    )


def render_pages(
    messages: DataFrame,
    trained_role: str = "assistant",
    page_events: int = _EVENTS_PER_PAGE,
) -> DataFrame:
    """``formatted`` and ``loss_spans`` per ``conv_id`` and ``page`` of so many sequence numbers.

    The spans are the UTF-8 byte ranges of the texts of ``trained_role``. Pages stay small however
    long a conversation is, so they are the output to use for logs that never end.
    """
    head = F.concat(F.lit(_OPEN), escape(F.col("role")), F.lit(_TEXT))
    body = F.col("body")
    start = F.octet_length(head).cast("long")
    span = F.struct(start.alias("start"), (start + F.octet_length(body)).alias("end"))
    turns = messages.withColumn("body", escape(F.col("text"))).select(
        "conv_id",
        F.expr(f"seq div {int(page_events)}").alias("page"),
        "seq",
        "message_id",
        F.concat(head, body, F.lit(_CLOSE)).alias("formatted"),
        F.filter(F.array(span), lambda _: F.col("role") == trained_role).alias(
            "loss_spans"
        ),
    )
    return _concatenate(turns, ["conv_id", "page"], ["seq", "message_id"])


def format_conversations(
    events: DataFrame,
    trained_role: str = "assistant",
    page_events: int = _EVENTS_PER_PAGE,
) -> DataFrame:
    """One row for each conversation that has a message left: its pages, joined.

    A single shuffle by conversation serves all steps. Only conversations with more events than a
    page holds are folded and rendered across many tasks first, which gives the same rows.
    """
    sizes = events.groupBy(F.col("conv_id").alias("long_id")).count()
    long = materialize(sizes.filter(F.col("count") > page_events).select("long_id"))
    long = broadcast_if_small(long)
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))

    def formatted(log: DataFrame) -> DataFrame:
        pages = render_pages(replay_events(log), trained_role, page_events)
        return _concatenate(pages, ["conv_id"], ["page"])

    log = events.select("conv_id", "seq", "message_id", "kind", "role", "text")
    usual = formatted(log.join(long, is_long, "left_anti").repartition("conv_id"))
    return usual.union(formatted(log.join(long, is_long, "left_semi")))


def parse_turns(formatted: Column) -> Column:
    """The original ``role`` and ``text`` of each turn of a rendered conversation."""

    def parse(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, _TEXT, 1), F.lit(len(_OPEN) + 1))
        text = F.substring_index(turn, _TEXT, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, _CLOSE), ""), parse)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All that a model would be trained to say, unescaped, with nothing in between."""

    def masked(data: Column) -> Column:
        return F.transform(
            loss_spans, lambda s: F.substr(data, s.start + 1, s.end - s.start)
        )

    return unescape(
        F.array_join(bind(formatted.cast("binary"), masked).cast("array<string>"), "")
    )
