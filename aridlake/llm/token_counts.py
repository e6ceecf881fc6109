"""Token counts at every word end of a text.

The tokens of a text up to a word are those up to the word before, plus the
word's own, since merges never cross white space. So one pass gives the exact
count of every such prefix. With the counts stored, it takes no tokenizer to say
how much of a document fits a budget or where to cut it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED_WORDS = 500_000

SPACES = (9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
"""Code points of white space in Unicode, which the vocabulary drops."""

WORDS = re.compile("[^" + "".join(map(chr, SPACES)) + "]+")
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
"""Characters that Python splits at and Unicode does not count as white space."""

IS_SPACE = np.zeros(0x110000, bool)
IS_SPACE[list(SPACES)] = True


PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}\x01]+")
"""How the vocabulary splits a word before merging; \\x01 stands between words here."""

UNUSUAL = re.compile("[^!-\u024f]|<\\|")
"""Marks words with other than Latin characters, or with what may be a special token."""


def _merges(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The tokenizer's merges for words that carry \\0 after each part, where it marks word ends.

    Token ids follow the order of the merges, so they serve as ranks.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ranks = {}
    for token, rank in tokenizer.get_vocab(with_added_tokens=False).items():
        if token not in special:
            plain = token.removesuffix("</w>") or token
            ranks[bytes(byte[c] for c in plain) + b"\0" * (plain != token)] = rank
    return tiktoken.Encoding("words", pat_str=r"\x01|[^\x00\x01]+\x00", mergeable_ranks=ranks, special_tokens={})


class WordTokens(dict):
    """Number of tokens by word, for the words met last."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = _merges(self.tokenizer)
        self.between = self.merges.encode_single_token(b"\x01")

    def learn(self, texts: list[list[str]]) -> None:
        """Tokenise the words of ``texts`` that are not known yet.

        Latin words go through the merges in one call, all others through the
        tokenizers library one by one.
        """
        if len(self) > CACHED_WORDS:
            self.clear()
        new = set().union(*texts).difference(self)
        other = [word for word in new if UNUSUAL.search(word)]
        self.update(zip(other, map(len, self.tokenizer.encode_batch_fast(other, add_special_tokens=False))))
        latin = list(new.difference(other))
        parts = PARTS.sub("\\g<0>\0", "".join(word + "\x01" for word in latin).lower())
        ids = np.array(self.merges.encode_ordinary(parts), np.int64)
        self.update(zip(latin, (np.diff(np.flatnonzero(ids == self.between), prepend=-1) - 1).tolist()))


@cache
def known_words(path: str) -> WordTokens:
    """One memory for all tasks that a worker process runs."""
    return WordTokens(path)


def split_words(text: str) -> list[str]:
    """The parts of a text between white space."""
    return WORDS.findall(text) if any(c in text for c in SEPARATORS) else text.split()


def word_ends(text: str) -> np.ndarray:
    """Code points up to the end of each word."""
    space = IS_SPACE[np.frombuffer(text.encode("utf-32-le"), "<u4")]
    return np.flatnonzero(~space & np.append(space[1:], True)) + 1


def _count(batches: Iterator[pa.RecordBatch], path: str, rows: int = 256) -> Iterator[pa.RecordBatch]:
    known = known_words(path)
    for batch in batches:
        for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
            texts = [text or "" for text in part.column("text").to_pylist()]
            words = [split_words(text) for text in texts]
            known.learn(words)
            counts = [np.cumsum(np.fromiter(map(known.__getitem__, w), np.int32, len(w)), dtype=np.int32) for w in words]
            offsets = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int32)
            ends = np.concatenate([word_ends(text) for text in texts]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("n_bytes"), pa.ListArray.from_arrays(offsets, pa.array(ends)),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(counts)))],
                ["doc_id", "n_bytes", "ends", "tokens"])


def prefix_token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Count the tokens of every prefix that ends with a word.

    ``tokenizer_path`` is a vocabulary of the tokenizers library whose merges do
    not cross white space and which drops it; every executor reads it. Returns
    per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``ends`` (code points up
    to the end of each word) and ``tokens`` (tokens up to there). Special tokens
    are counted where their strings stand in a text, and never added.

    Null and empty texts have no words. Other columns are ignored, repeated rows
    are counted each, and an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
                       .alias("n_bytes"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _count(batches, tokenizer_path),
                           f"doc_id {kind}, n_bytes bigint, ends array<int>, tokens array<int>")


def total_tokens(tokens: Column) -> Column:
    """Tokens of the whole text, from its prefix counts."""
    return F.coalesce(F.try_element_at(tokens, F.lit(-1)), F.lit(0)).cast("long")


def fitting_chars(ends: Column, tokens: Column, budget: int | Column) -> Column:
    """Code points of the longest prefix of whole words that has at most ``budget`` tokens."""
    words = F.size(F.filter(tokens, lambda n: n <= budget))
    return F.coalesce(F.get(ends, words - 1), F.lit(0))
