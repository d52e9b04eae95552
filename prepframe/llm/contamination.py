"""Verbatim traces of benchmark items in training texts, found with suffix arrays of the training words.

Each shard of texts gets its own suffix array: the places where a run of words known from the benchmark begins, in the
order of the words that follow. Every window of words of every item is looked up there by binary search, which yields all
places where it occurs. Windows that follow one another in both texts are joined to the longest verbatim matches.

The benchmark is sent to the tasks in blocks of bounded size, and the texts pass through one search per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from prepframe.llm.words import byte_runs, text_chunks

WINDOW = 10
BLOCK_BYTES = 30_000_000
SHARD_BYTES = 12_000_000
MATCHES = "array<struct<item:string,item_start:int,start:int,length:int>>"
_WORD = np.ones(256, bool)
_WORD[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False


def text_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and the number of each word's text.

    A word is a run of digits, letters A-Z (in lower case) and characters beyond ASCII.
    """
    words, owner, _ = byte_runs(texts, lambda raw: _WORD[raw])
    return words, owner


@dataclass
class Items:
    """The windows of a block of benchmark items: keys of their words, and where each begins in its item."""

    vocabulary: pa.Array
    keys: np.ndarray
    upper: np.ndarray
    sizes: np.ndarray
    item: np.ndarray
    start: np.ndarray
    names: list[str]
    short_starts: np.ndarray


def _keys(ids: np.ndarray, at: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """For each place the numbers of its next words, as bytes that sort like them; behind ``lengths`` words all is 0."""
    ids = np.append(ids, np.zeros(window, ids.dtype))
    columns = [np.where(lengths > i, ids[at + i], 0) for i in range(window)]
    return np.ascontiguousarray(np.column_stack(columns).astype(">u4")).view(f"S{4 * window}").ravel()


def read_items(names: list, texts: pa.Array, window: int = WINDOW) -> Items:
    """Cut items into windows of ``window`` words; an item with fewer words is one window, one without words none."""
    words, owner = text_words(texts)
    coded = words.dictionary_encode()
    ids = np.asarray(coded.indices).astype(np.int64) + 1
    count = np.bincount(owner, minlength=len(names))
    first = np.cumsum(count) - count
    place = np.arange(len(ids)) - first[owner]
    size = np.minimum(count, window)
    at = np.flatnonzero(place <= (count - size)[owner])
    sizes = size[owner[at]]
    keys = _keys(ids, at, sizes, window)
    upper = np.frombuffer(keys.tobytes(), np.uint8).reshape(len(keys), 4 * window).copy()
    upper[np.arange(4 * window) >= 4 * sizes[:, None]] = 0xFF
    short_starts = np.zeros(len(coded.dictionary) + 1, bool)
    short_starts[ids[at[sizes < window]]] = True
    return Items(coded.dictionary, keys, upper.view(f"S{4 * window}").ravel(), sizes, owner[at], place[at],
                 ["" if n is None else str(n) for n in names], short_starts)


def find_items(texts: pa.Array, items: Items, window: int = WINDOW) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Words of each text, and the longest matches: text, item, where they begin in both, and their length in words."""
    words, owner = text_words(texts)
    count = np.bincount(owner, minlength=len(texts))
    ids = pc.fill_null(pc.index_in(words, items.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    stops = (ids == 0) | np.append(owner[1:] != owner[:-1], True)[:len(ids)]
    ends = np.where(stops, np.arange(len(ids)) + (ids > 0), len(ids) + 1)
    known = np.minimum.accumulate(ends[::-1])[::-1] - np.arange(len(ids))  # known words from here on within the text
    at = np.flatnonzero((known >= window) | ((ids > 0) & items.short_starts[ids]))
    suffixes = _keys(ids, at, known[at], window)
    order = np.argsort(suffixes, kind="stable")
    at, suffixes = at[order], suffixes[order]
    low, high = np.searchsorted(suffixes, items.keys, "left"), np.searchsorted(suffixes, items.upper, "right")
    hits = high - low
    which = np.repeat(np.arange(len(hits)), hits)
    place = at[np.arange(len(which)) + np.repeat(low - np.cumsum(hits) + hits, hits)]

    item, start = items.item[which], items.start[which]
    order = np.lexsort((place, place - start, item))
    item, start, place, size = item[order], start[order], place[order], items.sizes[which][order]
    begins = np.ones(len(item), bool)
    begins[1:] = (item[1:] != item[:-1]) | (np.diff(place - start) != 0) | (np.diff(place) != 1) | (owner[place[1:]] != owner[place[:-1]])
    heads = np.flatnonzero(begins)
    lasts = np.append(heads[1:], len(item))[:len(heads)] - 1
    text = owner[place[heads]]
    order = np.argsort(text, kind="stable")
    heads, lasts, text = heads[order], lasts[order], text[order]
    return count, {"text": text, "item": item[heads], "item_start": start[heads], "start": place[heads] - (np.cumsum(count) - count)[text],
                   "length": place[lasts] - place[heads] + size[heads]}


def _search(batches: Iterator[pa.RecordBatch], items: Items, window: int, keep_text: bool) -> Iterator[pa.RecordBatch]:
    """Add the matches with one block of items to those found before."""
    names = pa.array(items.names, pa.string())
    for chunk in text_chunks(batches, most_bytes=SHARD_BYTES):
        count, found = find_items(chunk.column("text"), items, window)
        fields = [names.take(pa.array(found["item"])), *(pa.array(found[k].astype(np.int32)) for k in ("item_start", "start", "length"))]
        offsets = np.append(0, np.cumsum(np.bincount(found["text"], minlength=chunk.num_rows))).astype(np.int32)
        matches = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["item", "item_start", "start", "length"]))
        columns = {"id": chunk.column("id"), "n_words": count.astype(np.int64), "found": matches, "matches": chunk.column("matches")}
        yield pa.record_batch(columns | ({"text": chunk.column("text").cast(pa.string())} if keep_text else {}))


def _in_matches() -> Column:
    """Number of words inside at least one match."""
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("end"))))
    step = lambda done, s: F.struct(F.greatest(done["end"], s["end"]).alias("end"),
                                    (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["start"]))).alias("n"))
    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), step, lambda done: done["n"].cast("long"))


def benchmark_traces(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """What each text shares with benchmark items, one row per row of ``docs``.

    A text shares a passage with an item if ``window`` words in a row are the same, or the whole item if it is shorter.
    Returns ``id_col``; ``n_words``; ``n_hit``, its words in such passages; ``items``, the ids of these items as sorted
    strings, each once; and ``matches``, the longest shared passages with their places in item and text, in words.

    Null and empty texts have no words and share nothing, and neither does anything with an empty benchmark. An item
    without an id is named by an empty string.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / BLOCK_BYTES))
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.array().cast(MATCHES).alias("matches"))
    kind = found.schema["id"].dataType.simpleString()
    for block in range(blocks):
        some = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        texts = some["text"].cast(pa.binary()).combine_chunks() if some.num_rows else pa.array([], pa.binary())
        sent = docs.sparkSession.sparkContext.broadcast(read_items(some["item"].to_pylist(), texts, window))
        more = block < blocks - 1
        schema = f"id {kind}, n_words long, found {MATCHES}, matches {MATCHES}" + (", text string" if more else "")
        found = (found.mapInArrow(lambda b, sent=sent, more=more: _search(b, sent.value, window, more), schema)
                 .withColumn("matches", F.concat("matches", "found")).drop("found"))
    names = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return found.select(F.col("id").alias(id_col), "n_words", _in_matches().alias("n_hit"), names.alias("items"), "matches")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **columns: str) -> DataFrame:
    """``docs`` without the rows whose id has a text that shares a passage with a benchmark item; null ids stay."""
    found = benchmark_traces(docs, benchmark, id_col, **columns).filter("n_hit > 0").select(id_col).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)
