"""Packing tokenised documents into training windows of equal length.

Documents are tokenised and cut: full windows leave at once, and what remains of
a document, in pieces, is gathered into groups. The pieces of a group are dealt
over windows by multiway differencing (Karmarkar and Karp): partial partitions
are merged so that their imbalances cancel, the most uneven first. If a window
would exceed its capacity, the group gets one window more.

A task packs the documents of its own partition, so nothing is shuffled, and a
lost task packs the same documents again.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""How the byte-level vocabulary splits text before merging."""

END_OF_TEXT = "<|endoftext|>"
LONG_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
"""White space too long for the pattern, whose look-ahead keeps every character of it in memory."""


def difference(sizes: list[int], bins: int) -> list[list[int]]:
    """Split the numbers ``sizes`` into ``bins`` lists of indexes with nearly equal sums.

    The numbers, from the largest on, form partial partitions with one number
    for each bin. The two with the widest spread are merged, the fullest bins of
    one with the emptiest of the other, until one is left.
    """
    numbers = np.asarray(sizes, np.int64)
    order, heap = np.argsort(-numbers, kind="stable"), []
    for begin in range(0, len(order), bins):
        own = order[begin:begin + bins]
        sums = np.zeros(bins, np.int64)
        sums[:len(own)] = numbers[own]
        heap.append((int(sums[-1] - sums[0]), begin, sums, [[int(i)] for i in own] + [[] for _ in range(bins - len(own))]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, first, sums, members = heapq.heappop(heap)
        _, _, other_sums, other = heapq.heappop(heap)
        sums = sums + other_sums[::-1]
        by_size = np.argsort(-sums, kind="stable")
        merged = [members[i] + other[bins - 1 - i] for i in by_size]
        sums = sums[by_size]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), first, sums, merged))
    return heap[0][3] if heap else []


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``sizes`` per window; a window more whenever one would exceed ``capacity``."""
    bins = max(1, -(-sum(sizes) // capacity))
    while True:
        windows = difference(sizes, bins)
        if all(sum(sizes[i] for i in w) <= capacity for w in windows):
            return [w for w in windows if w]
        bins += 1


@cache
def read_encoding(path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The byte-level vocabulary of a ``.tiktoken`` file (token bytes in base64, and id), with end of text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def encode(text: str, path: str) -> np.ndarray:
    """Token ids of a whole text with the vocabulary at ``path``.

    The pattern makes one piece of white space, up to its last character if ordinary
    text follows. Very long white space is cut there first and merged on its own.
    """
    parts, done = [], 0
    for gap in LONG_GAP.finditer(text):
        ends = gap.end() == len(text) or text.startswith(END_OF_TEXT, gap.end())
        end = gap.end() if ends else gap.end() - 1
        parts += [read_encoding(path).encode_to_numpy(text[done:gap.start()], allowed_special="all"),
                  read_encoding(path, r"(?s).+").encode_to_numpy(text[gap.start():end], disallowed_special=())]
        done = end
    parts.append(read_encoding(path).encode_to_numpy(text[done:], allowed_special="all"))
    return np.concatenate(parts).astype("<u4")


FIELDS = ("start", "length", "doc_tokens", "sequence_id", "offset")


def _pack(batches: Iterator[pa.RecordBatch], ranks_path: str, end_id: int, capacity: int, piece: int,
          group: int) -> Iterator[pa.RecordBatch]:
    """Pieces of the documents in ``batches`` (columns doc_id, text), sequence by sequence."""
    end = np.array([end_id], "<u4")
    room = group * (capacity - capacity // 256)
    sequence = (TaskContext.get().partitionId() << 33) - 1
    waiting, tokens = [], 0

    def emit(windows: list[list[tuple]]) -> pa.RecordBatch:
        nonlocal sequence
        rows = []
        for window in windows:
            sequence, offset = sequence + 1, 0
            for doc_id, start, ids, total in window:
                rows.append((doc_id, ids.tobytes(), start, len(ids), total, sequence, offset))
                offset += len(ids)
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], id_type), pa.array(columns[1], pa.binary()),
             *[pa.array(c, pa.int64()) for c in columns[2:]]], ["doc_id", "ids", *FIELDS])

    def packed(pieces: list[tuple]) -> pa.RecordBatch:
        return emit([[pieces[i] for i in w] for w in fill_windows([len(p[2]) for p in pieces], capacity)])

    for batch in batches:
        id_type = batch.schema.field("doc_id").type
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = np.concatenate([encode(text.as_py() or "", ranks_path), end])
            full = len(ids) // capacity * capacity
            for begin in range(0, full, capacity * group):
                stop = min(full, begin + capacity * group)
                yield emit([[(doc_id, i, ids[i:i + capacity], len(ids))] for i in range(begin, stop, capacity)])
            for start in range(full, len(ids), piece):
                part = ids[start:start + piece]
                if tokens + len(part) > room:
                    cut = room - tokens
                    if cut:
                        waiting.append((doc_id, start, part[:cut], len(ids)))
                    yield packed(waiting)
                    waiting, tokens, start, part = [], 0, start + cut, part[cut:]
                waiting.append((doc_id, start, part, len(ids)))
                tokens += len(part)
    if waiting:
        yield packed(waiting)


def pack_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = 1, capacity: int = 2048, piece: int = 512, group: int = 128) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    ``ranks_path`` is a byte-level vocabulary in tiktoken's format; every
    executor reads it. Each document gets ``end_id`` at its end. Returns one row per piece of a document:
    ``doc_id``, ``ids`` (little-endian unsigned 32-bit numbers), ``start`` (ids
    of the document before the piece), ``length``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.

    Every ``capacity`` tokens of a document fill a sequence of their own. The
    rest is cut every ``piece`` tokens and packed with other documents, about
    ``group`` sequences at a time; that leaves about one per cent of padding, and
    part of a sequence per partition. Null and empty texts are one end token.
    Other columns are ignored; repeated rows are packed each; an empty table
    gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, ids binary, " + ", ".join(f"{name} bigint" for name in FIELDS)
    return rows.mapInArrow(lambda batches: _pack(batches, ranks_path, end_id, capacity, piece, group), schema)
