"""Conversations rebuilt from made-up mails that quote each other."""

from pyspark.sql import functions as F

from quarry.llm import threads

MAILS = [
    (1, "Shall we meet on Monday at the office?"),
    (2, "Monday is fine.\n\nOn Friday, A wrote:\n> Shall we meet on Monday\n> at the office?"),
    (3, "> > Shall we meet on Monday at the office?\n> Monday is fine.\nThen see you."),
    (4, "Is the train on time today, or is it late again?\nAlso, who has the tickets for all of us?"),
    (5, "> Also, who has the tickets for all of us?\nI have them."),
    (6, "Shall we meet on Monday at the office?"),
    (7, "> This was never said by anyone in here\nReally?"),
    (8, None),
    (8, None),
    (9, ">>> \n>"),
]


def test_threads(spark):
    mails = spark.createDataFrame([(*m, "clash") for m in MAILS], "msg_id long, text string, depth string")
    got = {r.msg_id: r for r in threads.conversations(mails).collect()}
    assert len(got) == 9
    assert {i: (r.parent_id, r.thread_id, r.depth) for i, r in got.items() if r.parent_id} == {2: (1, 1, 1), 3: (2, 1, 2), 5: (4, 4, 1)}
    assert (got[2].text, got[3].text, got[5].text, got[8].text, got[9].text) == ("Monday is fine.", "Then see you.", "I have them.", "", "")
    assert threads.conversations(mails.limit(0)).count() == 0


def test_scope_and_long_chains(spark):
    # Two mailboxes with the same made-up words; each reply quotes the one before.
    said = lambda i: f"message number {i} of a long exchange"
    rows = [(box * 1000 + i, box, said(i) + (f"\n> {said(i - 1)}" if i else "")) for box in (1, 2) for i in range(100)]
    mails = spark.createDataFrame(rows, "msg_id long, box int, text string")
    for r in threads.conversations(mails, scope=F.col("box")).collect():
        box, i = divmod(r.msg_id, 1000)
        assert (r.thread_id, r.depth, r.text) == (box * 1000, i, said(i))


def test_recurring_words_link_to_their_latest_use(spark):
    # Made-up mails: the same question again and again, each answered at once.
    ask = "Is there any news about the delivery?"
    rows = [(i, f"> {ask}\nNot yet, number {i}." if i % 3 == 2 else ask if i % 3 == 1 else "Something else.") for i in range(600)]
    got = threads.conversations(spark.createDataFrame(rows, "msg_id long, text string")).collect()
    assert {r.msg_id: r.parent_id for r in got} == {i: i - 1 if i % 3 == 2 else None for i in range(600)}
