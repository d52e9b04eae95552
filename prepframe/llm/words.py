"""Words of whole texts, and helpers for the Arrow batches that Spark hands to Python.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. ``bytes.split`` cuts UTF-8 at exactly these six bytes, so words never need decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
LOWER_BYTES = np.frombuffer(LOWER_ASCII, np.uint8)
WORD_PATTERN = rb"[^\x20\x09-\x0D]+"


def raw_texts(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8; a null text counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 12_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of text; a longer text stands alone. Null texts become empty."""
    for batch in batches:
        i = batch.schema.get_field_index(column)
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(i)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            chunk = batch.slice(begin, end - begin)
            yield chunk.set_column(i, column, pc.fill_null(chunk.column(i).cast(pa.binary()), b""))
            begin = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each text begins and the last one ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets.astype(np.int64) - offsets[0]


def byte_runs(texts: pa.Array, inside: Callable[[np.ndarray], np.ndarray]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All maximal runs of the bytes that ``inside`` marks, as binary values with A-Z in lower case.

    Also returns the number of each run's text, and where the run begins in the bytes of all texts together.
    ``texts`` is a binary column without nulls; no run goes on from one text into the next.
    """
    raw, offsets = text_bytes(texts)
    mask = inside(raw)
    begins = mask.copy()
    begins[1:] &= ~mask[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = mask[heads]
    at = np.flatnonzero(begins)
    kept = LOWER_BYTES[raw[mask]]
    ends = np.append(np.cumsum(mask, dtype=np.int64)[at] - 1, len(kept)).astype(np.int32)
    runs = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(kept)])
    return runs, np.searchsorted(offsets, at, "right") - 1, at


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` so that no group of equal keys is cut between two tables.

    Only the last group of a batch waits for the next one, so memory holds a batch and a group.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = [batch.column(k)[batch.num_rows - 1] for k in keys]
        same = np.ones(batch.num_rows, bool)
        for key, end in zip(keys, ends):
            same &= np.asarray(pc.equal(batch.column(key), end))
        first = int(np.argmax(same))
        if first:
            yield pa.Table.from_batches([*waiting, batch.slice(0, first)])
            waiting = [batch.slice(first)]
        elif waiting and any(waiting[-1].column(k)[0] != e for k, e in zip(keys, ends)):
            yield pa.Table.from_batches(waiting)
            waiting = [batch]
        else:
            waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)
