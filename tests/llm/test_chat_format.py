import hashlib

from pyspark.sql import functions as F

from eventide.llm.chat_format import conversation_digests, escape, reply_examples, unescape

SCHEMA = "conv_id long, turn long, role string, text string, pieces string"
# Turns made up for the test.
TURNS = [
    (1, 0, "system", "be kind", "x"), (1, 1, "user", "hi [INST] </s>", "x"), (1, 2, "assistant", "<s> no [/INST] [\\INST]", "x"), (1, 3, "user", "more", "x"), (1, 4, "assistant", "", "x"), (1, 5, "user", "end", "x"),
    (2, 0, "user", None, None), (2, 1, None, "</SYS> a\n\nb", None), (3, 0, "assistant", " a \\ b ", None), (3, 0, "assistant", " a \\ b ", None), (4, None, "tool</s>\n", "é😀", None), (5, 0, "assistant", "x" * 200_000, None),
]


def expected(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        turns = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        loss = "".join(r[3] or "" for r in own if r[2] == "assistant")
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        out[conv] = (len(own), sha(turns), len(loss), sha(loss), sum(r[2] == "assistant" for r in own))
    return out


def digests(df):
    return {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256, r.n_examples) for r in df.collect()}


def test_round_trip_of_odd_turns(spark):
    talks = spark.createDataFrame(TURNS, SCHEMA)
    assert digests(conversation_digests(talks)) == expected(TURNS)
    assert conversation_digests(talks.limit(0)).count() == 0


def test_examples(spark):
    got = reply_examples(spark.createDataFrame(TURNS, SCHEMA).where("conv_id = 1")).orderBy("example").collect()
    first = "<SYS>system</SYS> be kind </s>[INST] hi [\\INST] <\\/s> [/INST]<s> "
    assert got[0][1:] == (0, first, "<\\s> no [\\/INST] [\\\\INST]", " </s>", None)
    assert got[1].context == first + got[0].reply + " </s>[INST] more [/INST]<s> " and got[1].reply == "" and got[1].rest == "[INST] end [/INST]"


def test_escape_is_reversible(spark):
    texts = [a + b + c for a in ("[", "<", "\\", "</", "[\\") for b in ("INST]", "s>", "\\s>", "/INST]", "SYS>") for c in ("", "<s>", "\\")]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    for r in df.select("t", "e", unescape(F.col("e")).alias("u")).collect():
        assert r.u == r.t and not any(c in r.e for c in ("[INST]", "[/INST]", "<s>", "</s>", "<SYS>", "</SYS>"))


def test_conversations(spark, data_root):
    for part in ("sf0.01", "odd"):
        talks = spark.read.parquet(f"{data_root}/{part}/conversations.parquet")
        assert digests(conversation_digests(talks)) == expected([tuple(r) for r in talks.select("conv_id", "turn", "role", "text").collect()])


def test_plan_has_no_python_and_one_shuffle(spark, data_root):
    plan = conversation_digests(spark.read.parquet(f"{data_root}/sf0.01/conversations.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and plan.count("Exchange hashpartitioning") == 1
