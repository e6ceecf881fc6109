"""Exact, near and line duplicates against brute-force versions on small rows."""

import hashlib
import itertools
import random

import pytest

from aridlake.llm import near_dedup
from aridlake.llm.exact_dedup import exact_duplicates
from aridlake.llm.line_dedup import passage_windows, remove_repeated_passages, repeated_marks
from aridlake.llm.near_dedup import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, kept string"


def words(seed, n):
    dice = random.Random(seed)
    return ["".join(dice.choices("abcdefghij", k=4)) for _ in range(n)]


def test_exact_duplicates_match_grouping(spark):
    rows = [(i, f"text {i % 7}", "x") for i in range(40)] + [
        (50, None, "x"), (51, "", None), (None, "text 1", "x"), (60, "only", "x"), (60, "twice", "x"), (60, "twice", "x"),
        (None, "no id", "x"), (None, "no id", "x"), (70, "Text 1", "x"), (71, "w " * 50_000, "x")]
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(hashlib.sha256((text or "").encode()).hexdigest(), []).append(doc_id)
    assert len(found) == len(rows)
    for r in found:
        ids = groups[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert not r.kept or r.doc_id == r.keep_id
    assert sum(r.kept for r in found) == len(groups)


def test_near_duplicates_find_every_similar_pair(spark):
    rows, sets = [], {}
    for base in range(6):
        text = words(base, 120)
        for copy in range(8):
            own, dice = list(text), random.Random(f"{base} {copy}")
            for _ in range(copy // 2):
                own[dice.randrange(120)] = f"new{copy}"
            doc_id = base * 10 + copy
            rows.append((doc_id, " ".join(own), "x"))
            sets[doc_id] = {tuple(own[i:i + 5]) for i in range(116)}
    odd = [(100, None, "x"), (101, "", "x"), (102, " \n", "x"), (103, "two words", "x"), (104, "two words", "x"), (None, "one", "x")]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    parent = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                parent[a] = parent[b] = min(parent[a], parent[b])
    assert {i: found[i].class_id for i in sets} == parent
    assert [found[i].class_id for i in (100, 101, 102, 103, 104)] == [100, 101, 102, 103, 103]
    kept = drop_near_duplicates(spark.createDataFrame(rows + odd, SCHEMA))
    assert kept.columns == ["doc_id", "text", "kept"]
    assert {r.doc_id for r in kept.collect()} == {*parent.values(), 100, 101, 102, 103, None}


def test_one_row_of_each_class_stays_when_ids_repeat_or_lack(spark):
    a, b, c = (" ".join(words(i, 80)) for i in (31, 32, 33))
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (2, a, "x"), (None, b, "x"), (None, b, "x"), (None, b + " end", "x"),
            (None, c, "x"), (None, c, "x"), (3, "alone", "x")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text[:80]) for r in kept) == sorted(
        [(1, a[:80]), (0, b[:80]), (0, c[:80]), (3, "alone")])


def test_copies_of_copies_join_the_class_of_the_origin(spark):
    origin = words(7, 300)
    rows = [(0, " ".join(origin), "x")]
    for copy in range(20):
        first = list(origin)
        first[copy * 14:copy * 14 + 20] = words(100 + copy, 20)
        # Similar to the first copy, but no longer to the origin.
        second = list(first)
        at = (copy * 14 + 140) % 280
        second[at:at + 20] = words(200 + copy, 20)
        rows += [(1 + copy, " ".join(first), "x"), (101 + copy, " ".join(second), "x")]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.class_id, r.class_size) for r in found} == {(0, 41)}


def test_pairs_within_a_large_group_find_each_other(spark):
    # All texts share most bands through their template, but only the two of a pair are similar enough.
    template, rows = words(8, 261), []
    for i in range(0, 500, 2):
        own = words(1000 + i, 39)
        rows += [(i, " ".join(template + own), "x"), (i + 1, " ".join(template + own[:11] + words(5000 + i, 28)), "x")]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i, _, _ in rows}


def test_signatures_estimate_similarity():
    a, b = words(1, 400), words(1, 400)[:360] + words(2, 40)
    sets = [near_dedup.shingles(" ".join(x), 5) for x in (a, b)]
    true = len({*sets[0][0]} & {*sets[1][0]}) / len({*sets[0][0]} | {*sets[1][0]})
    one, two = near_dedup.signatures(sets)
    assert abs((one == two).mean() - true) < 0.15


def line_dedup_by_hand(rows, least):
    """Deletes every run of lines with enough words that was seen before, one run at a time."""
    seen, out = {}, {}
    for doc_id, text in rows:
        lines, gone = text.split("\n"), set()
        full = [i for i, x in enumerate(lines) if x.split()]
        for a, b in itertools.combinations_with_replacement(range(len(full)), 2):
            run = tuple(lines[i] for i in full[a:b + 1])
            if sum(len(x.split()) for x in run) >= least:
                first = seen.setdefault(run, (doc_id, full[a], full[b]))
                if first[:2] != (doc_id, full[a]):
                    begin = max(full[a], first[2] + 1) if first[0] == doc_id else full[a]
                    gone.update(range(begin, full[b] + 1))
        out[doc_id] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_repeated_passages_match_brute_force(spark):
    dice = random.Random(5)
    pool = [" ".join(words(i, dice.randint(1, 14))) for i in range(12)]
    rows = [(i, "\n".join(dice.choice([*pool, ""]) for _ in range(dice.randint(1, 9)))) for i in range(60)]
    shared = "\n".join(pool[:4])
    rows += [(60, f"start\n{shared}\nend"), (61, f"{shared}\nother end"), (62, "a b\n" * 30), (63, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows] + [(64, None, "x")], SCHEMA)
    found = {r.doc_id: r for r in remove_repeated_passages(docs, min_words=12).collect()}
    expected = line_dedup_by_hand(rows, 12)
    full = lambda text: [line for line in text.split("\n") if line.split()]
    assert {i: full(found[i].text) for i in expected} == {i: full(text) for i, text in expected.items()}
    assert found[64].text is None and found[64].removed_lines == []


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, drop_near_duplicates, remove_repeated_passages])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_repeated_fingerprints_are_followed_up(spark):
    texts = ["\n".join(" ".join(words(100 * i + j, 8)) for j in range(40)) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "_id bigint, _text string").selectExpr("*", "_id _doc")
    windows = passage_windows(docs, 50)
    assert windows.count() > 900 and repeated_marks(windows).count() == 0
    shared = docs.unionByName(docs.where("_id = 3").selectExpr("99 _id", "_text", "99 _doc"))
    marked = passage_windows(shared, 50)
    assert {r._id for r in marked.join(repeated_marks(marked), "mark").collect()} == {3, 99}
