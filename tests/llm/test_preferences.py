"""Pairs against a plain rendering. All conversations here are made up for the test."""

from itertools import takewhile

from docmart.llm.preferences import conversations, format_pairs

SCHEMA = "conv_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, prompt string"


def written(turns):
    return "".join(f"<|im_start|>{r or ''}\n{t or ''}<|im_end|>\n" for r, t in turns)


def test_pairs_equal_a_plain_rendering(spark):
    u, a, b, none = ("user", "hi"), ("assistant", "hello"), ("assistant", "go away"), (None, None)
    long = [("user" if i % 2 else "assistant", f"turn {i}") for i in range(3000)]
    pairs = [([u, a], [u, b]), ([u, a, u, a], [u, a, u, b]), ([u], [u, b]), ([u, a], [u, a]), ([], [u, a]), (None, [u]), (None, None),
             ([none, a], [none, b]), ([u, none, a], [u, a]), ([a, u, b], [b, u, b]), (long + [a], long + [b]), ([u, a], [u, b])]
    rows = {r.conv_id: r for r in format_pairs(spark.createDataFrame([(i, *p, "x") for i, p in enumerate(pairs)], SCHEMA)).collect()}
    for i, (chosen, rejected) in enumerate(pairs):
        chosen, rejected, got = chosen or [], rejected or [], rows[i]
        n = len(list(takewhile(lambda p: p[0] == p[1], zip(chosen, rejected))))
        assert (got.shared_turns, got.prompt) == (n, written(chosen[:n]))
        for side, turns in ((got.chosen, chosen), (got.rejected, rejected)):
            assert got.prompt + "".join(s.text for s in side) == written(turns)
            assert [s.text for s in side if s.learn] == [f"{t}<|im_end|>\n" for r, t in turns[n:] if r == "assistant"]
        assert got.usable == all(any(r == "assistant" for r, _ in t[n:]) for t in (chosen, rejected))


def test_conversations_are_ordered_and_empty_tables_work(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in conversations(turns).collect()}
    assert got == {1: [("user", "a"), ("assistant", "b")], None: [("user", None)]}
    assert format_pairs(spark.createDataFrame([], SCHEMA)).count() == 0
