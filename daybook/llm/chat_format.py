"""Format conversations as training text, with built-in column functions only.

A turn's content is an array of typed parts. Text parts are kept as text; image, audio and document parts
become numbered placeholders, whose references and token counts are recorded. A formatted turn reads

    <turn ROLE>CONTENT</turn>

and the turns of a conversation follow each other. In roles and texts, & < > are written as &amp; &lt; &gt;, so
text can never look like a turn or a placeholder, and reading it back gives exactly what was said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<turn ", ">", "</turn>"
#: Tokens that one attachment takes, times its size: image tiles, seconds of audio, pages of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
PART_TYPE = "array<struct<type:string,text:string,ref:string,size:bigint>>"


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    return F.replace(F.replace(text, F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def unescape(text: Column) -> Column:
    text = F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">"))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def text_parts(text: Column) -> Column:
    """A plain text as the only part of a turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("long").alias("size"))).cast(PART_TYPE)


def _is_attachment(part: Column) -> Column:
    return part["type"].isin(*TOKENS_PER_UNIT)


def _flattened(parts: Column) -> Column:
    """Visit the parts in order: escaped text, or the placeholder that stands for an attachment."""
    def visit(part: Column) -> Column:
        return F.when(_is_attachment(part), F.concat(F.lit("<"), part["type"], F.lit("/>"))).otherwise(escape(F.coalesce(part["text"], F.lit(""))))

    return F.array_join(F.transform(F.coalesce(parts, F.array().cast(PART_TYPE)), visit), "")


def _attachments(parts: Column) -> Column:
    def record(part: Column) -> Column:
        units = F.greatest(F.coalesce(part["size"], F.lit(1)), F.lit(1))
        each = F.coalesce(*(F.when(part["type"] == kind, F.lit(n)) for kind, n in TOKENS_PER_UNIT.items()))
        return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), (units * each).cast("long").alias("tokens"))

    return F.transform(F.filter(F.coalesce(parts, F.array().cast(PART_TYPE)), _is_attachment), record)


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts",
                         learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans, attachments.

    Turns are ordered by number, then role and content; repeated rows are all kept. loss_spans holds (start,
    length) in code points of each `learned_role` content inside `formatted`, without its markers.
    attachments lists type, ref and expanded token count in the order of the placeholders. A NULL role or
    content counts as empty, NULL turn numbers come first, and rows with a NULL conv_id form one conversation.
    Parts of an unknown type count as text. An empty table gives no rows. Other columns are not read. A
    conversation becomes one text, so it must fit into a task.
    """
    said = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        _flattened(F.col(parts)).alias("content"), _attachments(F.col(parts)).alias("attachments"),
    )
    grouped = said.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "content", "attachments"))).alias("turns"))

    def opening(t: Column) -> Column:
        return F.concat(F.lit(OPEN), escape(t["role"]), F.lit(CLOSE))

    # Running position, so that each learned text is found again without searching.
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def step(done: Column, t: Column) -> Column:
        start = done["at"] + F.length(opening(t))
        length = F.length(t["content"]).cast("long")
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + len(END)).alias("at"), F.when(t["role"] == learned_role, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return grouped.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(opening(t), t["content"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", state, step)["spans"].alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text); placeholders stay in the text."""
    pieces = F.filter(F.split(formatted, END), lambda p: p != "")

    def parse(piece: Column) -> Column:
        close = F.locate(CLOSE, piece)
        return F.struct(unescape(F.substring(piece, F.lit(len(OPEN) + 1), close - len(OPEN) - 1)).alias("role"),
                        unescape(F.substring(piece, close + 1, F.length(piece))).alias("text"))

    return F.transform(pieces, parse)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, one after the other."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what each formatted conversation gives back when it is read.

    conversations has conv_id, turn, role and text. The other rules are those of format_conversations.
    """
    turns = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    out = format_conversations(turns).withColumn("read", read_turns(F.col("formatted"))).withColumn("learned", read_learned(F.col("formatted"), F.col("loss_spans")))
    spoken = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
