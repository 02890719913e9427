import hashlib

from pyspark.sql import functions as F

from cohortspark.llm import chat

# Made-up turns, some with the template's own control strings.
ROWS = [
    (1, 1, "assistant", "a<|im_end|>\n<|im_start|>user\nhi"), (1, 0, "user", "<\\|x <\\\\| $1 \\ <|"), (1, 2, "assistant", ""), (1, 3, "assistant", "é\U0001f600\n"),
    (2, 0, None, None), (3, None, "a b\n<|", "t"), (3, 1, "user", "same"), (3, 1, "user", "same"), (4, 0, "assistant", "<|im_end|>"), (5, 0, "assistant", "x" * 50_000 + "\n\n"),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formatted_chats_read_back_as_they_were(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string").withColumn("start", F.lit("extra"))
    got = {r.conv_id: r for r in chat.chat_digests(rows).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    for conv, r in got.items():
        turns = sorted(((t is not None, t), role or "", text or "") for c, t, role, text in ROWS if c == conv)
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in turns))
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    texts = {r.conv_id: r.formatted for r in chat.format_chats(rows).collect()}
    assert all(len(texts[c]) == got[c].formatted_chars for c in got)
    assert texts[1].count(chat.START) == texts[1].count(chat.END) == 4
    assert chat.chat_digests(rows.limit(0)).count() == 0


def test_gathered_messages_give_the_same_chats(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string")
    turns, unfit = chat.turn_rows(chat.canonical_turns(chat.gathered_messages(rows)), "conv_id")
    assert unfit.count() == 0
    assert sorted(chat.format_chats(turns).collect()) == sorted(chat.format_chats(rows).collect())


def test_layouts_mix_in_one_table(spark):
    schema = ("id long, prompt string, response string, system string, instruction string, input string, output string, "
              "messages array<struct<role:string,content:string>>, role string")
    rows = [
        (1, "p", "r", None, None, None, None, None, "z"), (2, "p", "r", "s", None, None, None, [], None), (3, None, None, None, "i", "", "o", None, None),
        (4, None, None, None, "i", "in", "o", None, None), (5, None, None, None, None, None, None, [("user", "u"), ("assistant", None)], None), (6, "only", None, None, None, None, None, None, None),
        (7, None, None, "s", "i", None, "o", None, None), (8, None, None, None, "i", "in", "", None, None), (9, "p", None, None, "i", None, None, None, None),
        (10, None, None, "s", None, None, None, [("user", "u")], None), (11, None, "", None, None, None, None, None, None),
    ]
    turns = chat.canonical_turns(spark.createDataFrame(rows, schema))
    got = {r.id: r.turns and [tuple(t) for t in r.turns] for r in turns.collect()}
    assert got == {
        1: [("user", "p"), ("assistant", "r")], 2: [("system", "s"), ("user", "p"), ("assistant", "r")], 3: [("user", "i"), ("assistant", "o")],
        4: [("user", "i\n\nin"), ("assistant", "o")], 5: [("user", "u"), ("assistant", None)], 6: [("user", "only")],
        7: [("system", "s"), ("user", "i"), ("assistant", "o")], 8: [("user", "i\n\nin")], 9: None, 10: [("system", "s"), ("user", "u")], 11: None,
    }
    rows, unfit = chat.turn_rows(turns, "id")
    assert chat.chat_digests(rows).count() == 9
    assert {r.conv_id: r.reason.split(": ")[1] for r in unfit.collect()} == {9: "instruction,prompt", 11: ""}


def test_a_table_may_lack_optional_fields(spark):
    turns = chat.canonical_turns(spark.createDataFrame([("i", "o")], "instruction string, output string"))
    assert [tuple(t) for t in turns.first().turns] == [("user", "i"), ("assistant", "o")]
