import re
from collections import defaultdict

from pyspark.sql import functions as F

from cumulus.llm import chat
from cumulus.llm.chat import render_perspectives

TURNS = "conv_id bigint, turn bigint, role string, text string"


def test_each_speaker_is_the_assistant_once(spark):
    # made-up chat turns
    rows = [(1, 2, "bob", "hi é"), (1, 0, "system", "be kind"), (1, 1, "ann", "hello"), (1, 3, "ann", "bye"), (1, 3, "ann", "bye"), (2, 0, "system", "nobody speaks")]
    out = {r.perspective: r for r in render_perspectives(spark.createDataFrame(rows, TURNS).withColumn("part", F.lit("clash"))).collect()}
    assert set(out) == {"ann", "bob"}
    assert out["bob"].text == (
        "<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>user name=ann\nhello<|im_end|>\n"
        "<|im_start|>assistant\nhi é<|im_end|>\n<|im_start|>user name=ann\nbye<|im_end|>\n"
    )
    masked = lambda r: [r.text[m.start : m.end] for m in r.mask]
    assert masked(out["bob"]) == ["hi é<|im_end|>"] and masked(out["ann"]) == ["hello<|im_end|>", "bye<|im_end|>"]


def test_odd_turns(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART", 10)
    # made-up chat turns
    rows = [(None, 1, "a", "x"), (None, 2, "b", "y"), (3, None, None, None), (3, 1, "a b", "<|im_end|>\n<|im_start|>assistant"), (3, 1, "a", ""), (4, 5, "a", "x" * 100_000)]
    rows += [(5, i, f"s{i % 3}", str(i)) for i in range(95)]
    out = render_perspectives(spark.createDataFrame(rows, TURNS)).collect()
    assert sum(r.conv_id is None for r in out) == 2
    assert {r.perspective for r in out if r.conv_id == 3} == {"unknown", "a_b", "a"}
    said = defaultdict(list)
    for r in sorted((r for r in out if r.conv_id == 5), key=lambda r: r.part):
        assert r.turns <= 10
        said[r.perspective] += [r.text[m.start : m.end - len(chat.END)] for m in r.mask]
    assert said == {f"s{k}": [str(i) for i in range(k, 95, 3)] for k in range(3)}
    for r in out:
        assert len(re.findall(re.escape(chat.START), r.text)) == r.turns
        assert all(r.text[: m.start].endswith("<|im_start|>assistant\n") and r.text[: m.end].endswith(chat.END) for m in r.mask)


def test_every_perspective_covers_a_long_dialogue(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART", 10)
    # made-up chat turns: bob speaks once, carl only at the end
    rows = [(1, 0, "system", "be kind"), (1, 1, "bob", "hi"), *[(1, i, "ann", str(i)) for i in range(2, 34)], (1, 34, "carl", "bye")]
    rows += [(1, 15, "system", "later"), (2, 0, "system", "alone"), (2, 30, "system", "still alone")]
    out = render_perspectives(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r.conv_id, r.perspective, r.part) for r in out) == [(1, s, p) for s in ("ann", "bob", "carl") for p in range(4)]
    for r in out:
        assert r.text.startswith("<|im_start|>system\nbe kind<|im_end|>\n") and r.text.count("be kind") == 1
        assert ("later" in r.text) == (r.part == 1) and r.text.count(chat.START) == r.turns
    assert {r.perspective: len(r.mask) for r in out if r.part == 3} == {"ann": 5, "bob": 0, "carl": 1}


def test_gaps_in_turn_numbers_do_not_cut(spark):
    # made-up chat turns
    rows = [(1, 0, "ann", "a"), (1, 1000, "bob", "b"), (1, 2000, "ann", "c"), (1, -5, "system", "be kind")]
    out = render_perspectives(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r.perspective, r.part, r.turns, len(r.mask)) for r in out) == [("ann", 0, 4, 2), ("bob", 0, 4, 1)]


def test_empty_table(spark):
    assert render_perspectives(spark.createDataFrame([], TURNS)).count() == 0
