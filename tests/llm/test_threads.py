"""Conversations rebuilt from made-up mail with nested, partial and ambiguous quotes."""

import datetime as dt

from slicecast.llm.threads import build_conversations

DAY = dt.datetime(2026, 1, 1)


def quote(text):
    return "\n".join("> " + line for line in text.split("\n"))


def test_threads(spark):
    texts = {
        1: (0, "Hello all"), 2: (1, "Hello all"), 3: (30, "Hello all"),
        4: (2, "First answer\n\nOn Monday, Ann wrote:\n" + quote("Hello all")),
        5: (40, "Second answer\n\n" + quote("hello  ALL")),
        7: (50, "Only this part\n" + quote("Two paragraphs.")),
        8: (60, "Quotes nobody\n" + quote("never sent")),
        9: (70, None), 10: (71, ""),
    }
    texts[6] = (45, "Two paragraphs.\n\nThe other one.\n" + quote(texts[4][1]))
    rows = [(i, DAY + dt.timedelta(hours=h), f"a{i}", t, 0) for i, (h, t) in texts.items()] + [(None, DAY, "x", "x", 0), (11, None, "x", "x", 0)]
    rows.append(rows[0])
    got = {r.message_id: r for r in build_conversations(spark.createDataFrame(rows, "message_id long, sent_at timestamp, author string, text string, turn int")).collect()}
    assert {i: r.reply_to for i, r in got.items()} == {1: None, 2: None, 3: None, 4: 2, 5: 3, 6: 4, 7: 6, 8: None, 9: None, 10: None}
    assert [(r.conversation_id, r.turn, r.text) for i, r in sorted(got.items()) if i in (2, 4, 6, 7)] == [
        (2, 0, "Hello all"), (2, 1, "First answer"), (2, 2, "Two paragraphs.\n\nThe other one."), (2, 3, "Only this part")]


def test_deeper_quotes_bridge_blank_and_missing_messages(spark):
    # Made-up mail: message 3 is blank but for its quote, and 5 and 6 are not in the table.
    texts = {1: "The first question"}
    for i, own in enumerate(["An answer", "", "A late answer", "Lost", "Lost as well", "The last word"], 2):
        texts[i] = own + "\n\nOn Monday, Ann wrote:\n" + quote(texts[i - 1])
    rows = [(i, DAY + dt.timedelta(hours=i), "a", t) for i, t in texts.items() if i not in (5, 6)]
    got = build_conversations(spark.createDataFrame(rows, "message_id long, sent_at timestamp, author string, text string")).collect()
    assert {r.message_id: r.reply_to for r in got} == {1: None, 2: 1, 3: 2, 4: 2, 7: 4}
    assert {r.conversation_id for r in got} == {1}


def test_empty_table(spark):
    assert build_conversations(spark.createDataFrame([], "message_id long, sent_at timestamp, author string, text string")).collect() == []
