"""Chat conversations as training text, with typed content parts and a loss mask.

Each turn becomes ``<|role|>text</s>``. A message may hold text, images, audio and documents;
parts that are not text become placeholders in their order, and the attachments they stand for
are listed with the number of tokens that each will take once a model expands it. Control strings
inside a text are escaped so that they can be read back. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablediff.llm.rows import column

END = "</s>"
#: A control string, split where the escape goes: <|, <s>, </s>, [INST], [/INST].
CONTROL = r"(<|\[)(\\*)(\||/?s>|/?INST\])"
ESCAPED = r"(<|\[)\\(\\*)(\||/?s>|/?INST\])"
PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
IMAGE_PATCH = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 800
ATTACHED = ("image", "audio", "document")


def escape(text: Column) -> Column:
    """Control strings in the text, escaped ones too, get one more backslash."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def text_part(text: Column) -> Column:
    """A message's content of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *[F.lit(None).alias(c) for c in ("uri", "width", "height", "seconds", "pages")]).cast(PART))


def flattened(parts: Column) -> Column:
    """The parts as one text: escaped texts and placeholders in their order. Unknown types count as text.

    Neighbouring texts are escaped together, so that no control string can be put together from several.
    """
    state = lambda done, text: F.struct(done.alias("done"), text.alias("text"))

    def visit(seen: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), part.type, F.lit("|>"))
        return (F.when(part.type.isin(*ATTACHED), state(F.concat(seen.done, escape(seen.text), placeholder), F.lit("")))
                .otherwise(state(seen.done, F.concat(seen.text, F.coalesce(part.text, F.lit(""))))))

    return F.aggregate(parts, state(F.lit(""), F.lit("")), visit, lambda seen: F.concat(seen.done, escape(seen.text)))


def expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment takes in a model; unknown sizes count as the smallest."""
    at_least_one = lambda x: F.greatest(F.coalesce(F.ceil(x), F.lit(1)), F.lit(1)).cast("long")
    return (F.when(part.type == "image", at_least_one(part.width / IMAGE_PATCH) * at_least_one(part.height / IMAGE_PATCH))
            .when(part.type == "audio", at_least_one(part.seconds * AUDIO_TOKENS_PER_SECOND))
            .otherwise(at_least_one(part.pages * DOCUMENT_TOKENS_PER_PAGE)))


def format_chats(messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", content: str = "content", trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation from one row per message, ``content`` being an array of PART.

    Columns: conv_id, formatted, turns (where each turn and its text begin and end in
    ``formatted``, in code points, and whether the text counts in the loss) and attachments
    (turn, type, uri, tokens). Turns that tie are ordered by role and text; NULL roles, parts
    and texts are empty. A conversation is one text, so it is put together in one task.
    """
    parts = F.coalesce(column(content), F.array().cast(f"array<{PART}>"))
    rows = messages.select(
        column(conv_id).alias("conv_id"), column(turn).alias("turn"), F.coalesce(column(role), F.lit("")).alias("role"),
        flattened(parts).alias("text"),
        F.transform(F.filter(parts, lambda p: p.type.isin(*ATTACHED)), lambda p: F.struct(p.type.alias("type"), p.uri.alias("uri"), expanded_tokens(p).alias("tokens"))).alias("attached"))
    head = F.concat(F.lit("<|"), F.url_encode("role"), F.lit("|>"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumns({"n": F.row_number().over(in_order), "segment": F.concat(head, "text", F.lit(END))})
    end = F.sum(F.length("segment")).over(Window.partitionBy("conv_id").orderBy("n"))
    rows = rows.withColumn("start", end - F.length("segment"))
    text_start = F.col("start") + F.length(head)
    place = F.struct("start", text_start.alias("text_start"), (text_start + F.length("text")).alias("text_end"), F.col("role").isin(*trained).alias("loss"))
    told = F.sort_array(F.collect_list(F.struct("n", "segment", place.alias("place"), "attached")))
    return rows.groupBy("conv_id").agg(told.alias("told")).select(
        "conv_id", F.array_join("told.segment", "").alias("formatted"), F.col("told.place").alias("turns"),
        F.flatten(F.transform("told", lambda t: F.transform(t.attached, lambda a: F.struct((t.n - 1).alias("turn"), a.type.alias("type"), a.uri.alias("uri"), a.tokens.alias("tokens"))))).alias("attachments"))


def read_chats(chats: DataFrame) -> DataFrame:
    """``chats`` with ``messages`` read back from the formatted text: role, text and whether it counts in the loss."""
    # the end mark stands in no text, so it parts the turns
    segments = F.slice(F.split("formatted", END), F.lit(1), F.size("turns"))
    read = lambda s, t: F.struct(
        F.url_decode(F.substring_index(F.substring(s, 3, 2**31 - 1), "|>", 1)).alias("role"),
        unescape(F.substr(s, (t.text_start - t.start + 1).cast("int"), (t.text_end - t.text_start).cast("int"))).alias("text"),
        t.loss.alias("loss"))
    return chats.withColumn("messages", F.zip_with(segments, "turns", read))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Per conversation the digests of its turns and of the text in the loss, read back from the formatted text."""
    read = read_chats(chats).withColumn("loss", F.array_join(F.transform(F.filter("messages", lambda m: m.loss), lambda m: m.text), ""))
    told = F.array_join(F.transform("messages", lambda m: F.concat(m.role, F.lit("\n"), m.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("messages").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
