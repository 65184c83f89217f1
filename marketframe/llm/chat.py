"""Chat formatting: turns of typed parts to one training text with a loss mask.

A turn's parts are text, images, audio, documents or of any other type.  Text is
copied; attachments become placeholders in their place, and a separate list records
where each one belongs and how many tokens it expands to.  Only what the
assistant says is trained on.

Strings that steer a model are escaped inside texts, so no text can open or
close a turn: each gets one more backslash after its first character, and
reading takes one away.  The formatted text therefore holds the exact
conversation, and :func:`read_turns` gives it back.

A null role or text counts as empty, and so does a null list of parts.  Turns
are ordered by number, those without one first, then by role and content, so
ties and repeated rows come in one order.  All of it runs on Spark's built-in
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
ASSISTANT = "assistant"

#: First character and rest of what common chat templates treat as control strings.
_OPENS = r"([<\[])"
_RESTS = r"(/?s>|/?INST\]|/?SYS>>|\|[A-Za-z0-9_]+\|>)"

PART_TYPE = "array<struct<type:string,text:string,ref:string,units:double>>"

#: Tokens per unit of an attachment: image patches, seconds of audio, pages.  Other
#: types count one per unit.
TOKENS_PER_UNIT = {"image": 1.0, "audio": 25.0, "document": 1000.0}


def is_text(part: Column) -> Column:
    """Whether a part is copied; a part without a type is text."""
    return F.coalesce(part["type"], F.lit("text")) == "text"


def placeholder(part: Column) -> Column:
    """What stands for an attachment of any type, such as ``<|image|>``."""
    name = F.regexp_replace(part["type"], "[^A-Za-z0-9_]", "_")
    # Nor may a type's name be taken for the start or end of a turn.
    control = name.isin(*[mark[2:-2] for mark in (TURN, BODY, END)]) | (name == "")
    return F.concat(F.lit("<|"), name, F.when(control, "_").otherwise(""), F.lit("|>"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"{_OPENS}(\\*){_RESTS}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Reverse of :func:`escape`."""
    return F.regexp_replace(text, rf"{_OPENS}\\(\\*){_RESTS}", "$1$2$3")


def text_part(text: Column) -> Column:
    """A turn of plain text as a list of one part."""
    return F.array(
        F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("units"))
    ).cast(PART_TYPE)


def flatten_parts(parts: Column) -> Column:
    """Parts in order as one text, attachments as placeholders such as ``<|image|>``.

    Neighbouring texts are joined before escaping, so that two halves of a
    control string don't meet unescaped.
    """
    state = lambda done, open_: F.struct(done.alias("done"), open_.alias("open"))
    closed = lambda s: F.concat(s["done"], escape(s["open"]))
    return F.aggregate(
        F.coalesce(parts, F.array().cast(PART_TYPE)),
        state(F.lit(""), F.lit("")),
        lambda s, part: F.when(
            ~is_text(part), state(F.concat(closed(s), placeholder(part)), F.lit(""))
        ).otherwise(state(s["done"], F.concat(s["open"], F.coalesce(part["text"], F.lit(""))))),
        closed,
    )


def attachments(parts: Column) -> Column:
    """``type, ref, n_tokens`` of each placeholder, in order."""
    rate = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    found = F.filter(F.coalesce(parts, F.array().cast(PART_TYPE)), lambda part: ~is_text(part))
    return F.transform(
        found,
        lambda part: F.struct(
            part["type"].alias("type"),
            part["ref"].alias("ref"),
            F.ceil(F.coalesce(part["units"], F.lit(1.0)) * F.coalesce(rate[part["type"]], F.lit(1.0))).alias("n_tokens"),
        ),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, segments, attachments`` from ``conv_id, turn, role, parts``.

    ``segments`` are the pieces of ``formatted`` in order, each trained on
    (``loss``) or not.
    """
    turn = F.struct(
        F.col("turn").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        flatten_parts(F.col("parts")).alias("body"),
        attachments(F.col("parts")).alias("attachments"),
    )
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = lambda t: F.array(
        piece(F.concat(F.lit(TURN), escape(t["role"]), F.lit(BODY)), F.lit(False)),
        piece(t["body"], t["role"] == ASSISTANT),
        piece(F.lit(END), F.lit(False)),
    )
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.flatten(F.transform("turns", pieces)).alias("segments"),
            F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
        )
        .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "attachments")
    )


def read_turns(formatted: Column) -> Column:
    """``role, text`` of each turn of a formatted conversation."""
    pieces = F.split(formatted, r"<\|turn\|>")
    return F.transform(
        F.slice(pieces, 2, F.size(pieces)),
        lambda piece: F.struct(
            unescape(F.split(piece, r"<\|body\|>")[0]).alias("role"),
            unescape(F.split(piece, r"<\|body\|>|<\|end\|>")[1]).alias("text"),
        ),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What a formatted conversation holds, read back from its text and its mask.

    Takes ``conv_id, turn, role, text`` rows and returns the number and digest
    of the turns, the length and digest of what is trained on, and the length
    of the formatted text.
    """
    parts = text_part(F.col("text").cast("string")).alias("parts")
    formatted = format_conversations(conversations.select("conv_id", "turn", "role", parts))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = formatted.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(trained, "").alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
