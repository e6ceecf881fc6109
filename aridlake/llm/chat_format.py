"""Chat transcripts as training examples, one per assistant turn.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its reply is trained on. Turns are marked as

    <turn user>
    text
    </turn>

A text that contains a marker itself gets a backslash before it (and before any
backslashes that already stand there), so a marker in the output is always a
real one and the original text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "\n</turn>\n"


def escape(text: Column) -> Column:
    """``text`` with one backslash more before everything that looks like a marker."""
    return F.regexp_replace(text, r"(?<!\\)(\\*+</?turn)", r"\\$1")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"(?<!\\)\\(\\*+</?turn)", "$1")


def reply_examples(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text", target_role: str = "assistant") -> DataFrame:
    """One example for every turn of ``target_role``, with all earlier turns as context.

    Returns ``conv_id``, ``example`` (number of turns in it), ``text``,
    ``loss_start`` and ``loss_chars``: the part of ``text`` to train on, in code
    points from 0. Turns after the last reply follow in one more example of the
    whole conversation, whose ``loss_start`` and ``loss_chars`` are null.

    Null texts and roles count as empty, a null conversation id as an id. Turns
    with the same number, or none, are ordered by role and text; repeated rows
    are separate turns. Other columns are ignored. An example repeats its
    context by design, so one conversation must fit into one row.
    """
    role = F.coalesce(F.col(role_col), F.lit(""))
    body = F.coalesce(F.col(text_col), F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("_turn", "_role", "_body")
    marked = turns.select(F.col(conversation_col).alias("conv_id"), F.col(turn_col).alias("_turn"),
                          role.alias("_role"), escape(body).alias("_body"))
    so_far = marked.select(
        "conv_id", "_role", "_body",
        F.collect_list(F.concat(F.lit("<turn "), F.url_encode("_role"), F.lit(">\n"), "_body", F.lit(END)))
        .over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_turns"),
        F.lead(F.lit(True), 1, False).over(order).alias("_more"))
    trained = F.col("_role") == target_role
    examples = so_far.where(trained | ~F.col("_more")).select(
        "conv_id", F.size("_turns").alias("example"), F.concat_ws("", "_turns").alias("text"), "_body",
        trained.alias("_trained"))
    return examples.select(
        "conv_id", "example", "text",
        F.when(F.col("_trained"), F.length("text") - F.length("_body") - len(END)).alias("loss_start"),
        F.when(F.col("_trained"), F.length("_body")).alias("loss_chars"))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples, to compare them with the source.

    Returns per ``conv_id``: ``n_turns``, ``turns_sha256`` (over role, line feed,
    text, line feed of every turn), ``loss_chars`` and ``loss_sha256`` (over all
    text that is trained on, in order) and ``formatted_chars`` (of all examples).
    """
    trained = F.when(F.col("loss_start").isNotNull(),
                     unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars"))))
    read = examples.select("conv_id", "example", "text", trained.alias("_loss"),
                           F.length("text").alias("_chars"))
    whole = read.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("_text"),
        F.sort_array(F.collect_list(F.when(F.col("_loss").isNotNull(), F.struct("example", "_loss")))).alias("_losses"),
        F.sum("_chars").alias("formatted_chars"))
    parts = F.split("_text", END)
    plain = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda t: F.concat(
        F.url_decode(F.regexp_extract(t, r"\A<turn ([^>]*)>", 1)), F.lit("\n"),
        unescape(F.substring(t, F.locate("\n", t) + 1, F.length(t))), F.lit("\n")))
    loss = F.concat_ws("", F.transform("_losses", lambda x: x["_loss"]))
    return whole.select(
        "conv_id", (F.size(parts) - 1).cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", plain), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars")
