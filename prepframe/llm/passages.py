"""Passages that several texts share, found by comparing every window of words.

A passage is shared when each of its windows of ``MIN_WORDS`` words is found elsewhere too. Every window belongs to
the position in it where the ``GRAM`` words with the smallest hash start. The choice depends on the words alone, so
equal windows always belong to positions with equal words. Neighbouring windows of one position form a block.

Blocks are range-sorted over the cluster by the hash of their position. Most copies of a passage have equal blocks,
which settles all but the first of them at once. Where blocks of one position differ, as at the ends of a passage, the
first of each kind is taken apart and its windows are sorted in the same way. So a window meets all its copies, whatever
stands around them, and a very common passage is spread over many tasks.

Windows are compared by 64-bit hashes. Of equal windows only the first in the order of ids stays, and a word is dropped
only if an earlier place has it in the same passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from prepframe.llm.tables import write_for_now
from prepframe.llm.words import WORD_PATTERN, raw_texts, whole_groups, word_hashes
from prepframe.session import materialize

MIN_WORDS = 50
GRAM = 24
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PLACE = ["doc", "digest", "start"]
_SPANS = "array<struct<start:int,end:int>>"
_FOUND = "doc long, digest long, start int, end int, again int, shared boolean"


def gram_hashes(hashes: np.ndarray, gram: int) -> np.ndarray:
    """A hash of every ``gram`` consecutive word hashes, by doubling: two halves make a whole."""
    done, out = 1, hashes
    while done < gram:
        step = min(done, gram - done)
        out = (out[:-step] * _MULTIPLIER) ^ (out[step:] + (out[step:] >> np.uint64(29)))
        done += step
    out = (out ^ (out >> np.uint64(32))) * _MULTIPLIER
    return out ^ (out >> np.uint64(29))


def window_positions(grams: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive hashes, the position of the smallest; the first one if several are equal."""
    best, done = np.arange(len(grams)), 1
    while done < width:
        step = min(done, width - done)
        left, right = best[:-step], best[step:]
        best = np.where(grams[right] < grams[left], right, left)
        done += step
    return best


def _blocks(batches: Iterator[pa.RecordBatch], min_words: int, gram: int) -> Iterator[pa.RecordBatch]:
    """A row per block: the hash at its position, a hash of all its words, and where it starts and ends."""
    for batch in batches:
        out: dict[str, list] = {k: [np.empty(0, np.int64)] for k in ("gram", "block", "doc", "digest", "start", "end")}
        for doc, text in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1))):
            hashes = word_hashes(text.split())
            if len(hashes) < min_words:
                continue
            grams, windows = gram_hashes(hashes, gram), gram_hashes(hashes, min_words)
            position = window_positions(grams, min_words - gram + 1)
            first = np.flatnonzero(np.diff(position, prepend=-1))
            last = np.append(first[1:], len(position)) - 1
            offsets = (position[first] - first).astype(np.uint64)
            # the first and the last window hold all words of a block
            block = ((windows[first] * _MULTIPLIER) ^ (windows[last] + offsets)) * _MULTIPLIER + (last - first).astype(np.uint64)
            out["gram"].append(grams[position[first]].view(np.int64))
            out["block"].append(block.view(np.int64))
            out["doc"].append(np.full(len(first), doc, np.int64))
            out["digest"].append(np.full(len(first), xxhash.xxh64_intdigest(text, 42), np.uint64).view(np.int64))
            out["start"].append(first)
            out["end"].append(last + min_words)
        columns = {k: np.concatenate(v) for k, v in out.items()}
        yield pa.record_batch(columns | {k: columns[k].astype(np.int32) for k in ("start", "end")})


def _changes(rows: pa.Table, *columns: str) -> np.ndarray:
    """Whether each row differs from the one before in any of the columns; the first row does."""
    out = np.zeros(rows.num_rows, bool)
    out[0] = True
    for column in columns:
        values = np.asarray(rows[column])
        out[1:] |= values[1:] != values[:-1]
    return out


def _drop_from(rows: pa.Table, copies: np.ndarray, min_words: int) -> np.ndarray:
    """Where the words to drop begin in each row that is a copy of the row before; the end of the row for others.

    When the two overlap in one text, the first window of the earlier one stays.
    """
    start, end = np.asarray(rows["start"]), np.asarray(rows["end"])
    near = np.where(_changes(rows, "doc", "digest"), 0, np.append(0, start[:-1]) + min_words)
    return np.where(copies, np.maximum(start, near), end).astype(np.int32)


def _match_blocks(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Settle equal blocks; ``open`` marks those whose windows must be compared one by one.

    These are the first of each kind where the blocks of a position differ. Positions at either end of a partition may
    go on in another one, so their blocks are open too.
    """
    def match(rows: pa.Table, first: bool, last: bool) -> pa.RecordBatch:
        rows = rows.filter(pa.array(_changes(rows, "gram", "block", *_PLACE)))  # equal rows of the input count once
        new_gram, new_block = _changes(rows, "gram"), _changes(rows, "gram", "block")
        number = np.cumsum(new_gram) - 1
        differ = np.bincount(number, new_block) > 1
        differ[0] |= first
        differ[-1] |= last
        shared = ~new_block | np.append(~new_block[1:], False)
        is_open = new_block & differ[number]
        out = rows.select([*_PLACE, "end"]).append_column("again", pa.array(_drop_from(rows, ~new_block, min_words)))
        out = out.append_column("shared", pa.array(shared)).append_column("open", pa.array(is_open))
        return out.filter(pa.array(shared | is_open))

    held, first = None, True
    for rows in whole_groups(batches, ["gram"]):
        if held is not None:
            yield from match(held, first, False).to_batches()
            first = False
        held = rows
    if held is not None:
        yield from match(held, first, True).to_batches()


def _windows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """A row per window of the open blocks of each text."""
    for batch in batches:
        out: dict[str, list] = {k: [np.empty(0, np.int64)] for k in ("window", *_PLACE)}
        for doc, digest, text, blocks in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                             raw_texts(batch.column(2)), batch.column(3)):
            windows = gram_hashes(word_hashes(text.split()), min_words)
            first, end = (np.asarray(blocks.values.field(k)) for k in ("start", "end"))
            start = np.concatenate([np.arange(a, b - min_words + 1) for a, b in zip(first, end)])
            out["window"].append(windows[start].view(np.int64))
            out["doc"].append(np.full(len(start), doc, np.int64))
            out["digest"].append(np.full(len(start), digest, np.int64))
            out["start"].append(start)
        columns = {k: np.concatenate(v) for k, v in out.items()}
        start = columns["start"].astype(np.int32)
        yield pa.record_batch(columns | {"start": start, "end": start + np.int32(min_words)})


def _match_windows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Mark each window that equals the one before or behind it in order.

    The first and the last row of a partition come out in any case, with the partition's number as ``edge``.
    """
    task = TaskContext.get()
    part = task.partitionId() if task else 0
    held: pa.Table | None = None

    def match(rows: pa.Table, n_known: int, last: bool) -> pa.Table:
        """The rows after the ``n_known`` that were given out before; the last one waits unless it ends the partition."""
        copies = ~_changes(rows, "window")
        shared = copies | np.append(copies[1:], False)
        edge = np.full(rows.num_rows, -1)
        if not n_known:
            edge[0] = part
        if last:
            edge[-1] = part
        out = rows.append_column("again", pa.array(_drop_from(rows, copies, min_words)))
        out = out.append_column("shared", pa.array(shared)).append_column("edge", pa.array(edge))
        wanted = (shared | (edge >= 0)) & (np.arange(rows.num_rows) >= n_known)
        wanted[-1] &= last
        return out.filter(pa.array(wanted))

    n_known = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        rows = rows.filter(pa.array(_changes(rows, "window", *_PLACE)))  # equal rows of the input count once
        if rows.num_rows > 2:
            yield from match(rows, n_known, False).to_batches()
            rows, n_known = rows.slice(rows.num_rows - 2), 1
        held = rows
    if held is not None:
        yield from match(held, n_known, True).to_batches()


def _across_partitions(found: DataFrame, min_words: int) -> DataFrame:
    """Compare the last window of each partition with the first of the next one; two rows per partition come to the driver."""
    edges = found.filter("edge >= 0").orderBy("edge", "window", *_PLACE).toArrow()
    rows = []
    if edges.num_rows:
        copies = ~_changes(edges, "window")
        edges = edges.set_column(edges.schema.get_field_index("again"), "again", pa.array(_drop_from(edges, copies, min_words)))
        places = edges.select([*_PLACE, "end", "again"]).to_pylist()
        for i in np.flatnonzero(copies):
            rows += [(*places[i].values(), True), (*(places[i - 1] | {"again": places[i - 1]["end"]}).values(), True)]
    return found.sparkSession.createDataFrame(rows, _FOUND)


def _spans_by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite the spans of each text: all shared words, and those that an earlier place already has."""
    for table in whole_groups(batches, ["doc", "digest"]):
        start, end, again = (np.asarray(table[c]) for c in ("start", "end", "again"))
        heads = np.flatnonzero(_changes(table, "doc", "digest"))
        lists: dict[str, list[np.ndarray]] = {"shared": [], "repeated": []}
        for a, b in zip(heads, np.append(heads[1:], table.num_rows)):
            for name, begin in (("shared", start), ("repeated", again)):
                change = np.zeros(end[a:b].max() + 2, np.int64)
                np.add.at(change, begin[a:b] + 1, 1)
                np.add.at(change, end[a:b] + 1, -1)
                inside = np.cumsum(change) > 0
                lists[name].append(np.flatnonzero(inside[1:] != inside[:-1]).astype(np.int32))
        columns = {k: np.asarray(table[k])[heads] for k in ("doc", "digest")}
        for name, cuts in lists.items():
            flat = np.concatenate(cuts)
            offsets = pa.array(np.cumsum([0, *(len(c) // 2 for c in cuts)]), pa.int32())
            pairs = pa.StructArray.from_arrays([pa.array(flat[::2]), pa.array(flat[1::2])], ["start", "end"])
            columns[name] = pa.ListArray.from_arrays(offsets, pairs)
        yield pa.record_batch(columns)


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_words: int = MIN_WORDS, gram: int = GRAM) -> DataFrame:
    """Texts that share a passage of at least ``min_words`` words with another text or with themselves.

    Returns one row per such text: ``doc_id``, ``digest`` (XXH64 of the text), ``shared`` (all spans of
    words found elsewhere too) and ``repeated`` (the part of them to drop so that one copy of all words
    stays, in the text with the smallest id that has them). Spans count words from 0 and exclude their end.

    Rows without an id and texts that are null or shorter than ``min_words`` share nothing. Rows equal in id
    and text count as one text. Ids must be whole numbers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).filter("doc is not null")
    blocks, remove_blocks = write_for_now(texts.mapInArrow(
        lambda b: _blocks(b, min_words, gram), "gram long, block long, doc long, digest long, start int, end int"), "blocks")
    order = ["gram", "block", *_PLACE]
    alike = materialize(blocks.repartitionByRange(*order).sortWithinPartitions(*order)
                        .mapInArrow(lambda b: _match_blocks(b, min_words), _FOUND + ", open boolean"), "blocks_alike")
    remove_blocks()

    parts = alike.filter("open").groupBy("doc", "digest").agg(F.collect_set(F.struct("start", "end")).alias("blocks"))
    order = ["window", *_PLACE]
    windows = (texts.withColumn("digest", F.xxhash64("text")).join(parts, ["doc", "digest"]).select("doc", "digest", "text", "blocks")
               .mapInArrow(lambda b: _windows(b, min_words), "window long, doc long, digest long, start int, end int")
               .repartitionByRange(*order).sortWithinPartitions(*order))
    single = materialize(windows.mapInArrow(lambda b: _match_windows(b, min_words), "window long, " + _FOUND + ", edge long"), "windows_alike")

    columns = [*_PLACE, "end", "again"]
    spans = (alike.filter("shared").select(columns).union(single.filter("shared").select(columns))
             .union(_across_partitions(single, min_words).select(columns)))
    return (spans.repartition("doc", "digest").sortWithinPartitions("doc", "digest")
            .mapInArrow(_spans_by_text, f"doc long, digest long, shared {_SPANS}, repeated {_SPANS}")
            .withColumnRenamed("doc", id_col))


def _without(text: str, spans: list[dict]) -> str:
    """``text`` without the given spans of words and the white space after them."""
    raw = text.encode()
    starts = [m.start() for m in re.finditer(WORD_PATTERN, raw)] + [len(raw)]
    kept, at = [], 0
    for span in spans:
        kept.append(raw[at:starts[span["start"]]])
        at = starts[span["end"]]
    return b"".join([*kept, raw[at:]]).decode()


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with each shared passage left in one text only; a text without any word left is dropped.

    Other columns and all other rows come back as they are, also those with a null id or text.
    """
    found = (shared_passages(docs, id_col, text_col, min_words).filter(F.size("repeated") > 0)
             .select(F.col(id_col).alias("__doc"), F.col("digest").alias("__digest"), F.col("repeated").alias("__spans")))
    text = docs[text_col]
    joined = docs.join(found, (docs[id_col].cast("long") == found["__doc"]) & (F.xxhash64(text) == found["__digest"]), "left")

    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            i = batch.schema.get_field_index(text_col)
            spans = batch.column("__spans").to_pylist()
            texts = [_without(t, s) if s else t for t, s in zip(batch.column(i).to_pylist(), spans)]
            keep = [not s or bool(t.encode().split()) for t, s in zip(texts, spans)]
            out = batch.set_column(i, batch.schema.field(i), pa.array(texts, batch.schema.field(i).type))
            yield out.select(columns).filter(pa.array(keep))

    return joined.select(*columns, "__spans").mapInArrow(cut, docs.schema)
