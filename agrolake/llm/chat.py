r"""Conversations as training text, with an exact way back.

A turn is written as a header with its role, its text, and an end mark::

    ### user: How deep is the borehole?
    </turn>

``###`` and ``</turn>`` are control strings. The parser is deterministic: an end mark on a line of
its own closes a turn, and a control string inside a text is legal only behind a backslash, of which
reading removes one. Rendering is checked by that parser. A text that does not come back as it was
gets a backslash before each of its control strings, behind any it already has, and then always
does. The whole conversation is parsed once more and compared with its source in ``identical``.

The loss mask is a list of (start, chars) spans over ``formatted``: the assistant's texts, without
headers and end marks.

Defined results for odd input: a NULL text or role is empty; a NULL turn number comes first; turns
with the same number are ordered by role and text; repeated rows are repeated turns; a turn without a
conversation id is a conversation of its own, together with turns that equal it. Other input columns are
ignored. A conversation becomes one value, so it must fit in one (Spark's limit is 2 GB).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "\n</turn>\n"
CONTROL = r"(###|</turn>)"
#: Characters that would end or blur a header, and their escapes; the escape sign itself is first.
ROLE_ESCAPES = (("%", "%25"), (":", "%3A"), ("\n", "%0A"), ("<", "%3C"), ("#", "%23"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(\\*){CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(\\*){CONTROL}", "$1$2")


def _header(role: Column) -> Column:
    for sign, code in ROLE_ESCAPES:
        role = F.replace(role, F.lit(sign), F.lit(code))
    return F.concat(F.lit("### "), role, F.lit(": "))


def _role(name: Column) -> Column:
    for sign, code in reversed(ROLE_ESCAPES):
        name = F.replace(name, F.lit(code), F.lit(sign))
    return name


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation as (role, text); text is NULL where it breaks the rules."""

    def turn(piece: Column) -> Column:
        name = F.regexp_extract(piece, r"^### ([^:]*): ", 1)
        body = F.substring(piece, F.length(name) + F.lit(7), F.length(piece))
        # Read like the escapes, from left to right: "####" is a control string and a sign.
        legal = ~F.regexp_replace(body, rf"\\+{CONTROL}", " ").rlike(CONTROL)
        return F.struct(_role(name).alias("role"), F.when(legal, unescape(body)).alias("text"))

    pieces = F.split(formatted, END)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def format_chat(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``loss_spans`` and ``identical``."""
    rows = turns.select(
        F.col(conversation).alias("id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    rows = rows.withColumn("alone", F.when(F.col("id").isNull(), F.xxhash64("turn", "role", "text")))
    # One turn alone, as it stands: does the parser give it back?
    plain = parse(F.concat(_header(F.col("role")), F.col("text"), F.lit(END)))
    rows = rows.withColumn("back", plain)
    source = F.array(F.struct("role", "text"))
    rows = rows.withColumn(
        "body", F.when(F.col("back").eqNullSafe(source), F.col("text")).otherwise(escape(F.col("text")))
    ).withColumn("head", _header(F.col("role")))

    order = Window.partitionBy("id", "alone").orderBy("turn", "role", "text")
    chars = F.length("head") + F.length("body") + len(END)
    placed = rows.select(
        "id",
        "alone",
        F.row_number().over(order).alias("n"),
        (F.sum(chars).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len(END)).alias("start"),
        F.length("body").cast("long").alias("chars"),
        (F.col("role") == "assistant").alias("trained"),
        "role",
        "text",
        F.concat("head", "body", F.lit(END)).alias("piece"),
    )
    whole = placed.groupBy("id", "alone").agg(
        F.array_sort(F.collect_list(F.struct("n", "start", "chars", "trained", "role", "text", "piece"))).alias("turns")
    )
    whole = whole.select(
        "id",
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(
            F.filter("turns", lambda t: t["trained"]),
            lambda t: F.struct(t["start"].alias("start"), t["chars"].alias("chars")),
        ).alias("loss_spans"),
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"),
    )
    return whole.select(
        F.col("id").alias(conversation),
        "formatted",
        "loss_spans",
        (parse(F.col("formatted")) == F.col("source")).alias("identical"),
    )


def loss_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, as the source had it."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["chars"].cast("int"))),
        ),
        "",
    )
