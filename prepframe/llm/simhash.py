"""Near-duplicate texts by SimHash fingerprints, with pivot distance tables.

Each fingerprint gets a row in a table of Hamming distances to many fixed reference fingerprints (the
pivots). Two fingerprints that differ in at most ``d`` bits differ by at most ``d`` in every column of that
table, so a pair with a larger difference anywhere is discarded, and only the rest is compared bit by bit.

Distances to a pivot gather around 32, so the table alone can't deal the work out to a cluster. Fingerprints
therefore meet by bit blocks: with 64 bits in ``d + 2`` blocks, two fingerprints within ``d`` bits agree on at
least two whole blocks, and every two blocks make a group to search.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from prepframe.llm.components import connected_components, smallest_in_class, tiled, unite
from prepframe.llm.words import LOWER_ASCII, raw_texts, whole_groups
from prepframe.session import materialize

TILE = 4096
PIVOTS = np.random.default_rng(20).integers(0, 2**64, 16, np.uint64)
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the shingles of ``shingle`` lower-cased words: a bit is 1 if set in over half their hashes."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-1])
    n = max(1, len(words) - shingle + 1)
    stops = ends[-n:] - 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), stops.tolist())), np.uint64, n)
    octets = hashes.view(np.uint8).reshape(n, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(2 * ones.ravel() > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """Rows (doc, bits): the fingerprint of every whole text, as a signed long."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t, shingle) for t in raw_texts(batch.column(1))]
            yield pa.record_batch({"doc": batch.column(0), "bits": np.array(bits, np.uint64).view(np.int64)})

    return docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).mapInArrow(work, "doc long, bits long")


def _local_links(table: pa.Table, max_bits: int) -> pa.RecordBatch:
    """Links among fingerprints of equal group: each id with the smallest id that it reaches there."""
    bits = np.asarray(table["bits"]).view(np.uint64)
    ids = np.asarray(table["rep"])
    groups = np.column_stack([np.asarray(table[c]) for c in ("band", "part", "low", "high")])
    first = np.asarray(table["pivot"]).astype(np.int16)
    distances = np.bitwise_count(bits[:, None] ^ PIVOTS[1:]).astype(np.int16)
    heads = np.append(True, (groups[1:] != groups[:-1]).any(axis=1))
    group = np.cumsum(heads)
    labels = np.arange(len(bits))
    at, step = labels[:-1], 1
    while len(at):
        near = (group[at] == group[at + step]) & (first[at + step] - first[at] <= max_bits)
        at = at[near]  # rows of a group are sorted by this distance: who is too far now stays so
        a = at[labels[at] != labels[at + step]]
        for column in range(distances.shape[1]):
            a = a[np.abs(distances[a, column] - distances[a + step, column]) <= max_bits]
        a = a[np.bitwise_count(bits[a] ^ bits[a + step]) <= max_bits]
        if len(a):
            labels = unite(labels, a, a + step)
        step += 1
        at = at[at + step < len(bits)]
    least = smallest_in_class(labels, ids)
    linked = least != ids
    return pa.record_batch({"a": ids[linked], "b": least[linked]})


def _blocks(count: int) -> list[int]:
    """Bit masks of ``count`` blocks that cover 64 bits."""
    edges = [64 * i // count for i in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The fingerprint of each text, and the component of texts linked by at most ``max_bits`` differing bits.

    Returns ``id_col``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` (the smallest id reachable
    over links, the own one included), one row per row of ``docs``. Texts that are null or hold no word have
    fingerprint zero and are linked like any other; texts with fewer words than a shingle are one shingle.
    Rows without an id are fingerprinted but have no component unless another text shares their class.
    """
    spark = docs.sparkSession
    prints = materialize(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    classes = materialize(prints.groupBy("bits").agg(F.min("doc").alias("rep")), "classes")
    signed = lambda mask: F.lit(mask - (1 << 64) if mask >> 63 else mask)
    parts = [F.struct(F.lit(i).alias("band"), F.col("bits").bitwiseAND(signed(a | b)).alias("part"))
             for i, (a, b) in enumerate(combinations(_blocks(max_bits + 2), 2))]
    pivot = int(PIVOTS[:1].view(np.int64)[0])
    banded = (classes.filter("rep is not null").withColumn("at", F.explode(F.array(*parts)))
              .select("at.band", "at.part", "bits", "rep", F.bit_count(F.col("bits").bitwiseXOR(F.lit(pivot))).alias("pivot")))
    order = ["band", "part", "low", "high"]
    links = (tiled(banded, ["band", "part"], "bits", TILE).drop("own")
             .repartition(*order).sortWithinPartitions(*order, "pivot")
             .mapInArrow(lambda batches: (_local_links(t, max_bits) for t in whole_groups(batches, order)), "a long, b long"))
    components = connected_components(links).withColumnRenamed("id", "rep")
    named = classes.join(components, "rep", "left").select("bits", F.coalesce("component", "rep").alias("component_id"))
    return (prints.join(named, "bits")
            .select(F.col("doc").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one text of each component: that with the smallest id.

    Rows equal in id count as one text and stay together; rows without an id stay.
    """
    spare = (near_duplicates(docs, id_col, text_col, shingle, max_bits)
             .filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("__doc")))
    return docs.join(spare, docs[id_col].cast("long") == spare["__doc"], "left_anti")
