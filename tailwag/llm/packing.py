"""Packing tokenised texts into training sequences by minimum bin slack."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwag.llm.rows import bound_batches
from tailwag.llm.token_memo import tokenizer_path

#: How byte-level BPE of this family splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"
_PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())])
_PLACED = _PIECES + ", sequence_id long, offset long"


@lru_cache(maxsize=1)
def _encoding(ranks_file: str):
    import tiktoken

    ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks_file.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def fullest(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """The multiset of available lengths that fills ``capacity`` best, as {length: how many}.

    ``counts[n]`` says how many pieces of length n remain.  The longest
    remaining piece is always taken, so that every window makes progress.
    Bit s of ``reach`` is set if some multiset of the lengths seen so far
    sums to s; the bits before each added piece are kept, and backtracking
    through them finds the multiset of the largest sum.
    """
    lengths = np.flatnonzero(counts)[::-1].tolist()
    first, room = lengths[0], capacity - lengths[0]
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for n in lengths:
        for _ in range(min(int(counts[n]) - (n == first), room // n)):
            grown = (reach | reach << n) & mask
            if grown == reach:
                break
            steps.append((n, reach))
            reach = grown
        if reach >> room & 1:
            break
    left, taken = reach.bit_length() - 1, {first: 1}
    for n, before in reversed(steps):
        if not before >> left & 1:
            taken[n] = taken.get(n, 0) + 1
            left -= n
    return taken


def fill_windows(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of each piece and its offset there; no window holds more than ``capacity``."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(lengths, kind="stable")
    ends = np.searchsorted(lengths[order], np.arange(capacity + 1), side="right")
    counts = np.bincount(lengths, minlength=capacity + 1)
    opened = 0
    while counts.any():
        chosen = fullest(counts, capacity)
        for _ in range(min(int(counts[n]) // k for n, k in chosen.items())):  # the same filling, while it lasts
            at = 0
            for n, k in chosen.items():
                for piece in order[ends[n] - counts[n]:ends[n] - counts[n] + k]:
                    window[piece], offset[piece] = opened, at
                    at += n
                counts[n] -= k
            opened += 1
    return window, offset


def tokenised_pieces(docs: DataFrame, ranks: str, capacity: int, end_id: int) -> DataFrame:
    """Each text's ids and ``end_id`` after them, cut every ``capacity`` ids: one row per piece."""
    content = tokenizer_path(ranks).read_text(encoding="ascii")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(content)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encoding.encode(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                rows += [(doc_id, s, len(ids[s:s + capacity]), ids[s:s + capacity].tobytes(), len(ids))
                         for s in range(0, len(ids), capacity)]
            columns = list(zip(*rows)) or [()] * len(_PIECE)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECE)], schema=_PIECE)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _PIECES)


def pack(docs: DataFrame, ranks: str = "byte_bpe_50k.tiktoken", capacity: int = 1024, end_id: int = 0,
         block: int = 200_000, block_ids: int = 8_000_000) -> DataFrame:
    """Cut all texts into pieces and place these into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, start (the document's ids before it),
    length, ids (its token ids as little-endian 32-bit numbers, which
    ``numpy.frombuffer(ids, "<u4")`` reads), doc_tokens, sequence_id and
    offset (gapless from 0 in each sequence).  A training sequence is the ids
    of its pieces in the order of their offsets; its rows follow one another
    in that order.  Null texts count as empty and hold just ``end_id``; rows
    that repeat an id are packed each for itself.

    The pieces are shuffled once, evenly and by no key.  Each task packs
    blocks of about ``block`` pieces or ``block_ids`` ids at most on its own,
    so a block's last few sequences may stay part-filled.
    """
    bound_batches(docs.sparkSession)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal opened
            table = pa.Table.from_batches(waiting).combine_chunks()
            waiting.clear()
            window, offset = fill_windows(table["length"].to_numpy(), capacity)
            table = table.append_column("sequence_id", pa.array(window + opened)).append_column("offset", pa.array(offset))
            opened += int(window.max()) + 1
            order = np.lexsort((offset, window))
            for at in range(0, len(order), 2048):
                yield from table.take(order[at:at + 2048]).combine_chunks().to_batches()

        pieces = ids = 0
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                pieces += batch.num_rows
                ids += pc.sum(batch["length"]).as_py()
            if pieces >= block or ids >= block_ids:
                yield from packed()
                pieces = ids = 0
        if waiting:
            yield from packed()

    return tokenised_pieces(docs, ranks, capacity, end_id).hint("rebalance").mapInArrow(place, _PLACED)
