"""Chat training examples: one for every assistant turn, with all turns before it as context.

A conversation is rendered once, turn by turn.  Each assistant turn is an
example of its own: its prompt is everything rendered before the reply, and
only the reply is trainable.  The prompts of a conversation are prefixes of
each other, so an example is a narrow row that says how much of its rendered conversation is
its prompt and how much after that its reply; ``training_examples`` writes them out in full,
which takes about n times the text for a conversation of n turns.

A turn reads ``### role: text</turn>`` and a line feed.  Wherever a role or a
text holds one of these marks or a backslash, a backslash and a letter stand
in for it, so no text can imitate the template, and the text can be had back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, AFTER_ROLE, END = "### ", ": ", "</turn>"
CLOSE = END + "\n"

#: What stands in for each mark.  The backslash itself comes first when escaping and last when reading.
STANDINS = {"\\": "\\b", OPEN: "\\h", END: "\\e", AFTER_ROLE: "\\c"}


def escape(text: Column, marks: tuple[str, ...] = ("\\", OPEN, END)) -> Column:
    """``text`` without any of ``marks``; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for mark in marks:
        out = F.replace(out, F.lit(mark), F.lit(STANDINS[mark]))
    return out


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    for mark, standin in reversed(STANDINS.items()):
        text = F.replace(text, F.lit(standin), F.lit(mark))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, its rendered turns in order.

    Each has ``formatted``, the rendered text, and, for an assistant turn, the
    span of characters in it to train on (``loss_start`` from 0,
    ``loss_length``); both are null otherwise.  The example of an assistant
    turn is the text of all turns up to it.

    Turns are ordered by number; turns that share one by role and text, and
    repeated rows stay repeated turns.  Null roles and texts count as empty.
    Other columns are left out.  No rows give no rows.
    """
    head = F.concat(F.lit(OPEN), escape(F.col("role"), tuple(STANDINS)), F.lit(AFTER_ROLE))
    rendered = turns.select("conv_id", "turn", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    trained = F.col("role") == "assistant"
    turn = F.struct(
        "turn",
        F.concat("head", "body", F.lit(CLOSE)).alias("formatted"),
        F.when(trained, F.length("head")).alias("loss_start"),
        F.when(trained, F.length("body")).alias("loss_length"),
    )
    return rendered.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))


def training_spans(formatted: DataFrame) -> DataFrame:
    """One narrow row per assistant turn: ``conv_id``, ``example`` (the turn's place from 0), ``prompt_length`` and ``reply_length``.

    In the rendered conversation the prompt is what comes first, and the reply, which alone is trained on, follows it.
    """
    narrow = F.transform("turns", lambda t: F.struct(F.length(t.formatted).alias("length"), t.loss_start.alias("start"), t.loss_length.alias("reply")))
    each = formatted.select("conv_id", F.posexplode(narrow).alias("example", "turn"))
    earlier = Window.partitionBy("conv_id").orderBy("example").rowsBetween(Window.unboundedPreceding, -1)
    placed = each.withColumn("before", F.coalesce(F.sum("turn.length").over(earlier), F.lit(0))).filter("turn.start IS NOT NULL")
    return placed.select("conv_id", "example", F.expr("int(before + turn.start)").alias("prompt_length"), F.col("turn.reply").alias("reply_length"))


def _rendered(formatted: DataFrame) -> DataFrame:
    return formatted.select(F.col("conv_id").alias("conv"), F.array_join(F.transform("turns", lambda t: t.formatted), "").alias("formatted"))


def training_examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn, written out: ``conv_id, example, prompt, reply``.

    ``prompt`` ends where the reply begins and ``reply`` is escaped, so that
    the two together are the text a model reads.
    """
    both = training_spans(formatted).join(_rendered(formatted), F.col("conv_id").eqNullSafe(F.col("conv")))
    return both.select(
        "conv_id",
        "example",
        F.expr("substring(formatted, 1, prompt_length)").alias("prompt"),
        F.expr("substring(formatted, prompt_length + 1, reply_length)").alias("reply"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and report, from the formatted text alone, what it holds.

    Per conversation: the number of turns and a digest of all roles and texts,
    the length and digest of everything that is trained on, and the length of
    the formatted text.  They equal the same figures of the input exactly if
    formatting lost nothing and each reply is trained on once.
    """
    conversations = format_conversations(turns)
    spans = training_spans(conversations).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("prompt_length", "reply_length"))).alias("spans"))
    texts = _rendered(conversations).join(spans, F.col("conv_id").eqNullSafe(F.col("conv")), "left").withColumn("conv_id", F.col("conv"))

    def reply(span: Column) -> Column:
        return unescape(F.substring(F.col("formatted"), span.prompt_length + 1, span.reply_length))

    texts = texts.withColumn("trained", F.coalesce(F.array_join(F.transform("spans", reply), ""), F.lit("")))
    parts = texts.withColumn("parts", F.split("formatted", CLOSE)).withColumn("parts", F.slice("parts", 1, F.size("parts") - 1))

    def read(part: Column) -> Column:
        role = F.substring_index(part, AFTER_ROLE, 1)
        text = F.substring(part, F.length(role) + len(AFTER_ROLE) + 1, F.length(part))
        return F.concat(unescape(F.substring(role, F.lit(len(OPEN) + 1), F.length(role))), F.lit("\n"), unescape(text), F.lit("\n"))

    return parts.select(
        "conv_id",
        F.size("parts").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("parts", read), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
