"""Licence scan, language identification and quality rules."""

import random
import textwrap

import numpy as np

from aridlake.llm.language_id import fit_languages, identify_languages
from aridlake.llm.license_scan import BUCKETS, _features, scan_licenses, train_license_model
from aridlake.llm.license_texts import FRAMES, NAMES, NOTICES
from aridlake.llm.quality_rules import binomial_tail, choose_cutoff, judge_quality, keep_good, text_counts

DOCS = "doc_id long, text string, lang string, kept string"


def test_licence_notices_are_found(spark):
    model = train_license_model(["The harvest was good this year.", "We walked along the river for hours."] * 20)
    texts = {1: "Some text.\nReleased under the MIT License.", 2: "Her driving licence was renewed.", 3: None, 4: "",
             5: "This work is licensed under the GNU General Public License, version 3.\nLicensed under CC BY-NC 4.0.",
             6: "word " * 50_000 + "\nLicensed under the Apache License, Version 2.0."}
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in texts.items()], DOCS)
    found = {r.doc_id: r for r in scan_licenses(docs, model).collect()}
    assert {i: r.families for i, r in found.items()} == {
        1: ["mit"], 2: [], 3: [], 4: [], 5: ["cc-by-nc", "gpl-3.0"], 6: ["apache-2.0"]}
    assert [(n.line, n.text) for n in found[1].notices] == [(1, "Released under the MIT License.")]
    assert scan_licenses(docs.limit(0), model).count() == 0


def test_wrapped_and_commented_notices_are_one_notice(spark):
    model = train_license_model(["The harvest was good this year.", "We walked along the river for hours."] * 20)
    rows = [(family, "int x;\n\n" + "\n".join(mark + line for line in textwrap.wrap(text, width)) + "\n\nimport os")
            for family, text in NOTICES.items() for mark in ("", "# ", " * ", "// ") for width in (60, 78)]
    found = scan_licenses(spark.createDataFrame(rows + rows[:1], "doc_id string, text string"), model).collect()
    assert len(found) == len(rows) + 1
    assert [r for r in found if [(n.line, n.family) for n in r.notices] != [(2, r.doc_id)]] == []


def test_no_notice_is_ruled_out_before_scoring(spark):
    """The quick test of a paragraph spares work only: every accepted example comes through."""
    model = train_license_model(["The harvest was good this year."] * 20)
    texts = [frame.format(name) for frame in FRAMES for names in NAMES.values() for name in names]
    texts.append("Unless required by applicable law or agreed to in writing, software distributed under the License is "
                 "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.")
    accepted = set()
    for text in texts:
        grams = _features(text)
        z = model.weights[np.array(grams) % BUCKETS].sum(axis=0) / np.sqrt(len(grams)) + model.bias
        if np.exp(z[:-1].max()) / np.exp(z).sum() >= model.accept + 1e-3:
            accepted.add(text)
    docs = spark.createDataFrame([(text, text) for text in texts], "doc_id string, text string")
    found = {r.doc_id for r in scan_licenses(docs, model).collect() if r.notices}
    assert texts[-1] in accepted and accepted <= found


def test_languages_are_told_apart(spark):
    dice = random.Random(1)
    parts = {"aa": ["tion", "the", "ing", "wh"], "bb": ["ung", "sch", "ä", "keit"]}
    rows = [(i, " ".join("".join(dice.choices(parts[lang], k=3)) for _ in range(30)), lang, "x")
            for i, lang in enumerate(["aa", "bb"] * 100)]
    model = fit_languages(spark.createDataFrame(rows[:150], DOCS))
    odd = [(900, None, "aa", "x"), (901, "123 !?", "aa", "x"), (902, "", None, "x")]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows[150:] + odd, DOCS), model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows[150:])
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))
    assert fit_languages(spark.createDataFrame([], DOCS)) is None


def test_text_counts():
    assert text_counts("a b c a b c\n\nx\nx\n## X$") == (10, 12, 3, 1, 6, 1)
    assert text_counts("") == (0, 0, 0, 0, 0, 0)


def test_binomial_tail_is_exact():
    assert abs(binomial_tail(0, 10, 0.1) - 0.9 ** 10) < 1e-12
    assert abs(binomial_tail(2, 4, 0.5) - 11 / 16) < 1e-12


def test_cutoff_keeps_its_limit():
    clean = [0] * 64 + [2000]
    assert choose_cutoff(clean, [0, 0, 90] + [0] * 61 + [10], 0.02, 0.01) == 2
    assert choose_cutoff([0] * 64 + [50], [100] + [0] * 64, 0.02, 0.01) == -1  # too few good documents to be sure
    assert choose_cutoff([0, 200] + [0] * 62 + [1800], [0, 100] + [0] * 63, 0.02, 0.01) == -1


def test_labelled_rules_reject_what_good_documents_never_show(spark):
    dice = random.Random(2)
    plain = lambda: " ".join(f"w{dice.randrange(10**6)}" for _ in range(60))
    rows = [(i, plain() if i % 4 else plain().replace(" ", "$$$ "), "en", "x") for i in range(1600)]
    odd = [(5000, None, None, "x"), (5001, plain(), None, "x"), (5001, "short", "en", "x"), (None, plain(), "xx", "x")]
    docs = spark.createDataFrame(rows + odd, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 1600)] + [(None, 1)], "doc_id long, quality int")
    found = judge_quality(docs, labels).collect()
    assert {r.doc_id for r in found if not r.kept} == {*range(0, 1600, 4), 5000, 5001}
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 1200 + 2
    assert judge_quality(docs.limit(0), labels.limit(0)).count() == 0
