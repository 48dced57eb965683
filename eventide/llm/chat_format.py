r"""Chat conversations as training examples, one for every assistant reply.

Each turn is written between control strings:

* user: ``[INST] text [/INST]``
* assistant: ``<s> text </s>``
* any other role: ``<SYS>role</SYS> text </s>``

A control string inside a text gets a backslash after its first character
(``[INST]`` becomes ``[\INST]``); one that already has backslashes there gets
one more, so that taking one away restores every text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(/?(?:INST\]|SYS>|s>))"
TURN = r"(?s)\[INST\] (.*?) \[/INST\]|<s> (.*?) </s>|<SYS>(.*?)</SYS> (.*?) </s>"
REPLY_START, REPLY_END = "<s> ", " </s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + CONTROL, "$1$2$3")


def write_turn(turn: Column) -> Column:
    text = escape(turn["text"])
    return (
        F.when(turn["role"] == "user", F.concat(F.lit("[INST] "), text, F.lit(" [/INST]")))
        .when(turn["role"] == "assistant", F.concat(F.lit(REPLY_START), text, F.lit(REPLY_END)))
        .otherwise(F.concat(F.lit("<SYS>"), escape(turn["role"]), F.lit("</SYS> "), text, F.lit(" </s>")))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of formatted text, as an array of (role, text)."""
    found = [F.regexp_extract_all(formatted, F.lit(TURN), F.lit(i)) for i in range(5)]

    def turn(whole: Column, i: Column) -> Column:
        user, reply, role, other = (F.get(texts, i) for texts in found[1:])
        return (
            F.when(whole.startswith("[INST]"), F.struct(F.lit("user").alias("role"), unescape(user).alias("text")))
            .when(whole.startswith("<s>"), F.struct(F.lit("assistant").alias("role"), unescape(reply).alias("text")))
            .otherwise(F.struct(unescape(role).alias("role"), unescape(other).alias("text")))
        )

    return F.transform(found[0], turn)


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn: conv_id, example, context, reply, ending, rest.

    ``conversations`` has the columns conv_id, turn, role and text; others are
    ignored. ``context`` is everything before the reply and ``ending`` what
    closes it; only ``reply`` is under the loss mask. Examples are numbered from
    0. ``rest`` holds the turns after the last reply, in the last example only;
    a conversation without a reply is one row with a null example and all its
    turns in ``rest``. Turns that share a number stand in order of role and text,
    repeated rows are repeated turns, null turn numbers come first, and null
    roles and texts are empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    talks = talks.select(
        "conv_id",
        F.transform("turns", write_turn).alias("pieces"),
        F.filter(F.transform("turns", lambda t, i: F.when(t["role"] == "assistant", i + 1)), lambda i: i.isNotNull()).alias("replies"),
    )
    examples = talks.select("conv_id", "pieces", F.size("replies").alias("n"), F.posexplode_outer("replies").alias("example", "at"))
    before = F.array_join(F.slice("pieces", F.lit(1), F.coalesce(F.col("at") - 1, F.lit(0))), "")
    piece = F.get("pieces", F.col("at") - 1)
    after = F.array_join(F.slice("pieces", F.coalesce("at", F.lit(0)) + 1, F.size("pieces")), "")
    last = F.col("example").isNull() | (F.col("example") == F.col("n") - 1)
    return examples.select(
        "conv_id",
        "example",
        F.when(F.col("at").isNotNull(), F.concat(before, F.lit(REPLY_START))).alias("context"),
        F.substring(piece, F.lit(len(REPLY_START) + 1), F.char_length(piece) - len(REPLY_START + REPLY_END)).alias("reply"),
        F.when(F.col("at").isNotNull(), F.lit(REPLY_END)).alias("ending"),
        F.when(last, after).alias("rest"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its formatted examples.

    conv_id, n_turns, turns_sha256 (role and text of every turn, each followed
    by a line end), loss_chars and loss_sha256 (the replies under the loss mask),
    formatted_chars (over all examples) and n_examples.
    """
    examples = reply_examples(conversations)
    written = F.concat_ws("", "context", "reply", "ending", "rest")
    whole = F.max(F.when(F.col("rest").isNotNull(), written))
    read = examples.groupBy("conv_id").agg(
        whole.alias("whole"),
        F.sort_array(F.collect_list(F.when(F.col("example").isNotNull(), F.struct("example", "reply")))).alias("replies"),
        F.sum(F.char_length(written)).alias("formatted_chars"),
        F.count("example").alias("n_examples"),
    )
    read = read.select(
        "conv_id",
        read_turns(F.col("whole")).alias("turns"),
        F.array_join(F.transform("replies", lambda r: unescape(r["reply"])), "").alias("loss"),
        "formatted_chars",
        "n_examples",
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
