"""Conversations rebuilt from quotes. The messages are made up for the tests."""

from __future__ import annotations

from encore.llm.quotations import conversations

MESSAGES = [
    (1, "ann", "Shall we meet on Monday? The room is free."),
    (2, "ben", "Monday is fine.\n\nAnn wrote:\n> Shall we meet on\n> Monday? The room is free."),
    (3, "cat", "Unrelated news."),
    (4, "ann", "Then bring the plans."),  # quotes nothing, but message 5 shows what it answers
    (5, "ben", "> then bring   the PLANS.\n>> Monday is fine.\n>>> Shall we meet on Monday?\nI will bring them."),
    (6, "dan", "> Never written by anyone.\nWho said that?"),
    (7, "eve", None),
    (8, "eve", ">>>>\n> \n"),
    (None, "fay", "> Unrelated news.\nNo id."),
]


def test_reply_trees_without_quotes(spark):
    messages = spark.createDataFrame([(*m, 0) for m in MESSAGES], "message_id long, author string, text string, level int")
    rows = {r.message_id: r for r in conversations(messages).collect()}
    assert {k: (r.conversation_id, r.turn, r.parent_id) for k, r in rows.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (3, 0, None), 4: (1, 2, 2), 5: (1, 3, 4), 6: (6, 0, None), 7: (7, 0, None), 8: (8, 0, None),
        None: (None, 0, None)}
    assert [rows[k].text for k in (2, 5, 6, 7, 8)] == ["Monday is fine.", "I will bring them.", "Who said that?", "", ""]


def test_long_threads_repeats_and_no_rows(spark):
    rows = [(k, "x", f"Message number {k}." + (f"\n> Message number {k - 1}." if k else "")) for k in range(40)]
    messages = spark.createDataFrame(rows + rows[:1], "message_id long, author string, text string")
    found = conversations(messages).collect()
    assert len(found) == 41 and all((r.conversation_id, r.turn) == (0, r.message_id) for r in found)
    assert conversations(messages.limit(0)).count() == 0


def test_equal_messages_of_two_threads_are_told_apart(spark):
    rows = []
    for first, topic in ((10, "tea"), (20, "rain")):
        rows += [(first, "ann", f"A note on {topic}."), (first + 1, "ben", f"Thanks!\n> A note on {topic}."),
                 (first + 2, "ann", f"You are welcome.\n> Thanks!\n>> A note on {topic}.")]
    messages = spark.createDataFrame(rows, "message_id long, author string, text string")
    assert {r.message_id: (r.conversation_id, r.turn, r.parent_id) for r in conversations(messages).collect()} == {
        10: (10, 0, None), 11: (10, 1, 10), 12: (10, 2, 11), 20: (20, 0, None), 21: (20, 1, 20), 22: (20, 2, 21)}
