"""Pack texts into sequences of a fixed number of tokens, best fit first, in a tree of rounds.

Texts longer than a sequence are cut. Pieces are dealt into groups that pack themselves, each piece into the fullest
sequence that still holds it. Full sequences are done. Those with the most room go on as single items to the next
round, where several groups pack together again, until one group is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from prepframe.llm.tables import write_for_now
from prepframe.llm.words import raw_texts
from prepframe.session import materialize

CAPACITY = 4096
GROUP_PIECES = 50_000
FAN_IN = 16
ROOMIEST = 512
_REMEMBER = 1_000_000
_MARKS_AT_END = re.compile(rb"(?<=[a-z])([.,;:!?|*$%&#]+)(?=\s|$)")


class _Ids(dict):
    """Token ids of words, as little-endian 32-bit numbers; a word is tokenized once in each Python process.

    Holds for tokenizers that lower-case text and never join it across white space or from letters to marks: letters
    may then be lower-cased first, and marks at the end of a word be cut off, to have fewer different words.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, special)) or b"(?!)", re.IGNORECASE)

    def of_text(self, text: bytes) -> bytes:
        if self.special.search(text):  # only exact spellings are special tokens, so letters must stay as they are
            return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, _MARKS_AT_END.sub(rb" \1", text.lower()).split()))

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= 40:
            if len(self) >= _REMEMBER:
                self.clear()
            self[word] = ids
        return ids


@cache
def _ids_of(path: str) -> _Ids:
    return _Ids(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of whole texts with ``end_id`` behind each, cut into pieces of at most ``capacity``.

    Returns ``id_col``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit numbers). Null and empty texts
    are one piece with ``end_id`` alone. The tokenizer must lower-case text, drop white space and keep letters and marks apart; its file must be readable
    under ``tokenizer_path`` on every executor.
    """
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _ids_of(tokenizer_path)
        for batch in batches:
            for some in range(0, batch.num_rows, 1000):
                part = batch.slice(some, 1000)
                row, piece, ids = [], [], []
                for i, text in enumerate(raw_texts(part.column(1))):
                    all_ids = known.of_text(text) + end
                    cuts = range(0, len(all_ids), step)
                    row += [i] * len(cuts)
                    piece += range(len(cuts))
                    ids += [all_ids[a:a + step] for a in cuts]
                piece = np.array(piece, np.int32)
                yield pa.record_batch({"id": part.column(0).take(pa.array(row, pa.int32())), "piece": piece, "start": piece.astype(np.int64) * capacity,
                                       "length": np.array([len(x) // 4 for x in ids], np.int64), "ids": pa.array(ids, pa.binary())})

    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = picked.schema[0].dataType.simpleString()
    return picked.mapInArrow(work, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put items, longest first, each into the fullest bin that still holds it.

    Returns each item's bin and offset there, and how full each bin is. ``rooms`` is a number whose bit r is set
    while a bin with room r is open.
    """
    bins, offsets, fills = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[item])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            bin_ = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, bin_ = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = bin_, fills[bin_]
        fills[bin_] += n
        if room > n:
            open_bins[room - n].append(bin_)
            rooms |= 1 << (room - n)
    return bins, offsets, np.array(fills, np.int64)


def _pack(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack one group; ``onward`` marks the bins with the most room, which can still take or join others."""
    items = items.sort_values("item", kind="stable")
    bins, offsets, fills = best_fit(items["length"].to_numpy(), capacity)
    onward = np.zeros(len(fills), bool)
    onward[np.argsort(fills, kind="stable")[:ROOMIEST]] = True
    onward &= fills < capacity
    first = np.full(len(fills), np.iinfo(np.int64).max)
    np.minimum.at(first, bins, items["item"].to_numpy())
    return pd.DataFrame({"item": items["item"], "group": items["group"], "bin": first[bins], "offset": offsets, "fill": fills[bins], "onward": onward[bins]})


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies in as few sequences as best fit finds.

    Columns of these names are replaced. Sequences hold at most ``capacity`` tokens and have no gaps; a piece must not be longer. Each group forwards at most
    ``ROOMIEST`` sequences to the next round, the emptiest ones: of the others, hardly any could take one more item.
    """
    rows, _ = write_for_now(pieces.drop("sequence_id", "offset").withColumn("__item", F.monotonically_increasing_id()), "pieces")
    groups = max(1, ceil(rows.count() / GROUP_PIECES))
    schema = "item long, group int, bin long, offset long, fill long, onward boolean"
    pack = lambda items: items.groupBy("group").applyInPandas(lambda g: _pack(g, capacity), schema)
    items = rows.select(F.col("__item").alias("item"), F.col(length_col).cast("long").alias("length"),
                        F.pmod(F.xxhash64("__item"), F.lit(groups)).cast("int").alias("group"))
    placed = materialize(pack(items), "packed")
    while groups > 1:
        groups = ceil(groups / FAN_IN)
        open_bins = (placed.filter("onward").groupBy("bin").agg(F.first("fill").alias("length"), F.first("group").alias("group"))
                     .select(F.col("bin").alias("item"), "length", F.floor(F.col("group") / FAN_IN).cast("int").alias("group")))
        moved = pack(open_bins).select(F.col("item").alias("bin"), F.col("group").alias("to_group"), F.col("bin").alias("to"),
                                       F.col("offset").alias("shift"), F.col("fill").alias("to_fill"), F.col("onward").alias("to_onward"))
        placed = materialize(placed.join(moved, "bin", "left").select(
            "item", F.coalesce("to_group", F.floor(F.col("group") / FAN_IN).cast("int")).alias("group"), F.coalesce("to", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"), F.coalesce("to_fill", "fill").alias("fill"),
            F.coalesce("to_onward", F.lit(False)).alias("onward")), "packed")
    where = placed.select(F.col("item").alias("__item"), F.col("bin").alias("sequence_id"), "offset")
    return rows.join(where, "__item").drop("__item")
