"""Formatted conversations give every turn back, and each reply is trained on once."""

import hashlib

from wardflow.llm.chat_format import conversation_digests, format_conversations, training_examples

# Made up for the test: chats whose texts imitate the template.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi # there"), (1, 2, "user", None), (1, 3, "assistant", "bye"), (1, 4, "user", "left"),
    (2, 0, "user", "\\### Assistant: </turn> ok"), (2, 1, "assistant", "</turn>\n### user: \\h\\b\\\\e</turn"),
    (3, 2, "assistant", ""), (3, 2, "assistant", ""), (3, 1, "a: b\\c:", "### ### \\"), (3, 7, None, "é\U0001f600\n" * 3000),
    (4, 5, "user", "only"), (None, 1, "assistant", "no id"),
] + [(5, i, ("user", "assistant")[i % 2], f"text {i}: ") for i in range(300)]
SCHEMA = "conv_id long, turn long, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_equal_the_input(spark):
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(TURNS[::-1], SCHEMA)).collect()}
    assert set(found) == {t[0] for t in TURNS}
    for conv, row in found.items():
        turns = sorted([t for t in TURNS if t[0] == conv], key=lambda t: t[1])
        replies = "".join(t[3] or "" for t in turns if t[2] == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(replies), sha(replies))
        assert row.formatted_chars > sum(len(t[3] or "") for t in turns)


def test_examples_hold_all_turns_before_the_reply(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA)
    rows = training_examples(format_conversations(turns)).filter("conv_id = 1").orderBy("example").collect()
    start = "### user: hello</turn>\n### assistant: "
    assert [(r.prompt, r.reply) for r in rows] == [
        (start, "hi # there"), (start + "hi # there</turn>\n### user: </turn>\n### assistant: ", "bye")
    ]
    assert conversation_digests(turns.limit(0)).count() == 0
