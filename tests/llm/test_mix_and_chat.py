"""Source mixing and chat formatting."""

import hashlib

import pytest
from pyspark.sql import functions as F

from aridlake.llm.chat_format import conversation_digests, escape, reply_examples, unescape
from aridlake.llm.source_mix import mix_sources, training_sequence

DOCS = "doc_id long, text string, source string, size string"


def share_by_hand(sizes, weights, total, cap):
    """Shares the words by weight, and again what capped sources leave."""
    target, open_sources = {}, set(sizes)
    while open_sources:
        rate = (total - sum(target.values())) / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * rate > cap * sizes[s]}
        target |= {s: cap * sizes[s] for s in full} if full else {s: weights[s] * rate for s in open_sources}
        open_sources -= full or open_sources
    return target


def test_mix_meets_targets_in_position_order(spark):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 5}" if i % 11 else None, "x") for i in range(400)]
    rows += [(400, None, "s1", "x"), (401, "", "s2", "x"), (None, "a b", "s3", "x"), (402, "a " * 5000, "s0", "x"), (3, "w", "tiny", "x")]
    found = mix_sources(spark.createDataFrame(rows, DOCS), chunks=8).collect()
    assert len(found) == len(rows)
    sizes, taken = {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 2 * r["size"] and all(0 <= p <= 1 for p in r.positions)
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    expected = share_by_hand(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for r in found:
        assert r.target == pytest.approx(expected[r.source]) and r.source_size == sizes[r.source]
    assert {s: abs(taken[s] - expected[s]) <= 1 for s in sizes} == dict.fromkeys(sizes, True)


def test_schedules_say_when_a_source_is_seen(spark):
    docs = spark.createDataFrame([(i, "one two", s, "x") for i in range(3000) for s in ("a", "b", "c")], DOCS)
    mean = dict(mix_sources(docs).where("taken > 0").groupBy("source").agg(
        F.avg(F.get("positions", F.lit(0)))).collect())
    # Source b rises and is taken for the most part late; c falls.
    assert mean["b"] > 0.6 and mean["c"] < 0.45


def test_training_sequence_returns_the_documents(spark):
    docs = spark.createDataFrame([(i, "one two three", "ab"[i % 2], "own") for i in range(100)], DOCS)
    found = training_sequence(docs)
    assert found.columns == docs.columns
    assert {r["size"] for r in found.collect()} == {"own"} and abs(found.count() - 150) <= 1
    assert training_sequence(docs.limit(0)).count() == 0


def test_conversations_read_back(spark):
    # Made-up turns with markers, backslashes and odd white space inside.
    turns = {1: [("system", "be kind"), ("user", "hi"), ("assistant", "</turn>"), ("user", "\\</turn>\n"), ("assistant", "\\\\<turn user>")],
             2: [("user", "a\n</turn>\n<turn assistant>\nb")], 3: [("assistant", ""), ("as\nsistant>", "x\\")],
             4: [("user", "é" * 5000), ("assistant", "\n\n")]}
    rows = [(c, i, role, text, "x") for c, t in turns.items() for i, (role, text) in enumerate(t)]
    rows += [(5, 0, "assistant", None, "x"), (None, None, None, None, "x")]
    examples = reply_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, example string"))
    found = {r.conv_id: r for r in conversation_digests(examples).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, own in {**turns, 5: [("assistant", "")], None: [("", "")]}.items():
        loss = "".join(text for role, text in own if role == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in own))
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(loss), sha(loss))
    first = examples.where("conv_id = 1").orderBy("example").collect()
    assert [r.example for r in first] == [3, 5] and first[1].text.startswith(first[0].text)


def test_escape_is_reversible(spark):
    texts = ["".join(p) for a in ("", "\\", "\\\\") for b in ("<turn ", "</turn>", "<tur") for p in [(a, b), (b, a), (a, b, a, b)]]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", unescape(escape(F.col("t"))).alias("back"))
    assert all(r.t == r.back for r in df.collect())
