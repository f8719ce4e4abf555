"""Chat formatting: snapshots collapse into the longest conversation. All turns are made up for the test."""

from __future__ import annotations

from tokendesk.llm import chat

TURNS = "conv_id long, turn long, role string, text string, n string"


def test_only_maximal_conversations_are_rendered(spark):
    said = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", "see you")]
    rows = [(conv, i, *said[i], "x") for conv, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for i in range(n)]
    rows += [(5, 0, "user", "hi", "x"), (5, 1, "assistant", "other", "x"), (2, 1, *said[1], "x")]
    rows += [(6, None, None, None, None), (7, 3, "user", "", "x"), (None, 0, "user", "lost", "x")]
    got = {row["conv_id"]: row for row in chat.format_chats(spark.createDataFrame(rows, TURNS)).collect()}
    assert {conv: (row["n_turns"], row["n_copies"]) for conv, row in got.items()} == {2: (4, 2), 5: (2, 1), 6: (1, 1), 7: (1, 1)}
    assert got[5]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"
    assert chat.format_chats(spark.createDataFrame([], TURNS)).count() == 0
