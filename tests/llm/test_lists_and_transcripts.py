"""Dated URL lists and transcripts on rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitwall.llm import transcripts, url_lists


def test_entries_hold_from_their_day_to_the_next(spark):
    day = lambda month, d=1: dt.datetime(2024, month, d)
    entries = [("Bad.org", "block", day(2)), ("bad.org", "allow", day(4)), ("bad.org", "remove", day(6)), ("bad.org/x", "block", day(5)), ("bad.org", None, day(3)), (None, "block", day(1))]
    pages = [(1, "http://a.bad.org/x", day(1)), (2, "http://a.bad.org/x", day(2)), (3, "https://u@BAD.org:80/x/y?z", day(5, 2)), (4, "http://bad.org/", day(4, 9)),
             (5, "http://bad.org/", day(7)), (6, None, day(2)), (7, "http://bad.org/", None), (8, "http://notbad.org/", day(3))]
    found = url_lists.judge_captures(spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp"),
                                     spark.createDataFrame(entries, "pattern string, action string, listed_at timestamp"))
    assert {r.page_id: (r.blocked, r.pattern) for r in found.collect()} == {
        1: (False, None), 2: (True, "bad.org"), 3: (True, "bad.org/x"), 4: (False, "bad.org"), 5: (False, None), 6: (False, None), 7: (False, None), 8: (False, None)}


def test_speakers_are_recovered(spark):
    known = [("User: hi\nAssistant: hello\nhow are you\nUser: fine", [1, 2, 5, 1]), ("Q: why?\nA: because\nof that", [1, 2, 5])] * 20
    model = transcripts.fit_speakers(spark.createDataFrame(known, "text string, speakers array<int>"))
    texts = spark.createDataFrame([("Human: one\n\nBot: two\nthree",), (None,), (" \n",)], "text string")
    chats = [r.chat for r in transcripts.format_transcripts(texts, model).select("chat").collect()]
    assert chats == ["<|user|>\none\n<|end|>\n<|assistant|>\ntwo\nthree\n<|end|>", "", ""]


def test_lines_of_unknown_speakers_are_not_counted(spark):
    # Made-up chats; nobody knows who said the middle line.
    known = [("User: hi\nhm\nAssistant: hello", [1, None, 2])]
    model = transcripts.fit_speakers(spark.createDataFrame(known, "text string, speakers array<int>"))
    seen = transcripts.fit_speakers(spark.createDataFrame([("User: hi", [1])], "text string, speakers array<int>"))
    assert (model.first == seen.first).all() and (model.step == seen.step).all() and (model.seen[1] == seen.seen[1]).all()


def test_text_that_looks_like_a_marker_stays(spark):
    # Made-up chats, in which only two speakers mark their turns.
    known = [("User: how?\nAssistant: so\nthen so\nand so", [1, 2, 5, 5])] * 30
    model = transcripts.fit_speakers(spark.createDataFrame(known, "text string, speakers array<int>"))
    text = "User: how?\nAssistant: so\nNote: stir well\nA\nWarning: hot"
    (chat,) = transcripts.format_transcripts(spark.createDataFrame([(text,)], "text string"), model).collect()
    said = "\n".join(t.text for t in chat.turns)
    states = model.speakers([x.feature for x in transcripts.read_lines(text)])
    for line, state in zip(text.split("\n"), states):
        assert state < 3 or line in said
    assert 5 in states
