"""Packing and token counts against the tokenizers library."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aridlake.llm import packing
from aridlake.llm.packing import fill_windows, pack_documents
from aridlake.llm.token_counts import fitting_chars, prefix_token_counts, total_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, tokens string"


def odd_texts():
    dice = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "the", "'s", "é", "e\u0301", "1", "!", "<|endoftext|>", "<|endo", "\x1c", "\xa0", "日本", "İ", "Σ"]
    texts = ["".join(dice.choices(parts, k=dice.randrange(14))) for _ in range(400)]
    return [*texts, None, "", "long text, " * 20_000]


def test_windows_hold_every_number_once():
    dice = random.Random(4)
    for _ in range(50):
        sizes = [dice.randint(1, 100) for _ in range(dice.randint(0, 200))]
        windows = fill_windows(sizes, 100)
        assert sorted(i for w in windows for i in w) == list(range(len(sizes)))
        assert all(sum(sizes[i] for i in w) <= 100 for w in windows)


def test_very_long_white_space_gives_the_ids_of_the_library():
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for gap in (" ", "\n", "\t", "\r\n", "\u3000"):
        for text in (gap * 1_000_000, f"a b{gap * 1_000_000}c", f"{gap * 600_000}'s{gap * 600_000}<|endoftext|> x"):
            ids = packing.encode(text, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_packed_pieces_give_the_ids_back(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    pieces = pack_documents(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).collect()
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert sum(p.length for p in own) <= 2048


def test_prefix_counts_match_the_library(spark):
    texts = odd_texts()
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    counted = prefix_token_counts(docs, path).select("*", total_tokens(F.col("tokens")).alias("n"),
                                                     fitting_chars(F.col("ends"), F.col("tokens"), 5).alias("fits"))
    size = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for r in counted.collect():
        text = texts[r.doc_id] or ""
        assert (r.n, r.n_bytes) == (size(text), len(text.encode()))
        assert all(size(text[:end]) == n for end, n in list(zip(r.ends, r.tokens))[:20])
        assert size(text[:r.fits]) <= 5
    assert prefix_token_counts(docs.limit(0), path).count() == 0
