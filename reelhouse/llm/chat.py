"""Chat formatting that can be read back exactly.

A turn is written as ``### role: text``, a line break, and ``</turn>``.  The
two control strings ``### `` and ``</turn>`` mark turns wherever they stand
without a backslash before them.  Each turn is first written as it is and
parsed again; where the parser does not return the very same role and text,
the text's control strings get a backslash, which the parser takes off.  One
backslash more is always enough, and the finished conversation is parsed once
again to prove it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
MARKS = rf"(?<!\\)(?:{OPEN}|{CLOSE})"


def escaped(text: Column) -> Column:
    for mark in (OPEN, CLOSE):
        text = F.replace(text, F.lit(mark), F.lit("\\" + mark))
    return text


def unescaped(text: Column) -> Column:
    for mark in (OPEN, CLOSE):
        text = F.replace(text, F.lit("\\" + mark), F.lit(mark))
    return text


def header(role: Column) -> Column:
    """Start of a turn; the role is URL-encoded, so it holds no colon, space or line break."""
    return F.concat(F.lit(OPEN), F.url_encode(role), F.lit(": "))


def written(role: Column, text: Column) -> Column:
    return F.concat(header(role), text, F.lit("\n" + CLOSE + "\n"))


def parsed(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``.

    Marks cut the conversation into turns and the line breaks between them,
    by turns; a stray mark shifts that order, so what is returned then differs
    from any source.
    """
    parts = F.filter(F.split(formatted, MARKS, -1), lambda _, i: i % 2 == 1)
    return F.transform(parts, lambda part: F.struct(
        F.url_decode(F.substring_index(part, ": ", 1)).alias("role"),
        unescaped(F.substr(part, F.instr(part, ": ") + 2, F.length(part) - F.instr(part, ": ") - 2)).alias("text")))


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id, formatted`` and ``loss_spans``, the start (from 1) and
    length within ``formatted`` of every text of ``learn_role``: the loss mask.
    Turns follow in the order of ``turn``, repeated ones in that of role and
    text, and none is dropped.  A null role or text is written as an empty one;
    rows with a null ``conv_id`` form one conversation.  An error is raised if
    a conversation could not be read back.
    """
    source = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
    same = parsed(written(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text"))
    body = F.when(same, F.col("text")).otherwise(escaped(F.col("text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    pieces = source.withColumn("body", body).withColumn(
        "before", F.coalesce(F.sum(F.length(written(F.col("role"), F.col("body")))).over(order), F.lit(0)).cast("int"))
    whole = pieces.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "body", "before"))).alias("turns"))
    formatted = F.array_join(F.transform("turns", lambda t: written(t.role, t.body)), "")
    proven = F.when(parsed(F.col("formatted")) == F.transform("turns", lambda t: F.struct(t.role, t.text)),
                    F.col("formatted")).otherwise(F.raise_error(F.lit("a conversation cannot be read back")))
    spans = F.transform(F.filter("turns", lambda t: t.role == learn_role), lambda t: F.struct(
        (t.before + F.length(header(t.role)) + 1).alias("start"), F.length(t.body).alias("length")))
    return whole.withColumn("formatted", formatted).select(
        "conv_id", proven.alias("formatted"), spans.alias("loss_spans"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what is read back from formatted conversations.

    ``turns_sha256`` covers role and text of every turn, each with a line
    break after it; ``loss_sha256`` all text under the loss mask.
    """
    spoken = F.array_join(F.transform(parsed(F.col("formatted")),
                                      lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss_spans", lambda s: unescaped(
        F.substr("formatted", s.start, s.length))), "")
    return formatted.select("*", loss.alias("loss")).select(
        "conv_id", F.size(parsed(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
