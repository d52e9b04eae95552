"""Mix the sources of a corpus to target weights, dealt out to shards by a hypergeometric splitting tree.

Each source's texts stand on a line in a random order and are cut into blocks of equal length; its target says how
many blocks the mix takes. The blocks of all sources are then dealt to the output shards: the shards are halved again
and again, and each half gets its number of blocks by one draw from the multivariate hypergeometric distribution, as
if all blocks were shuffled in one urn. A shard finds its own share by following its branch of the tree, so no task
needs the whole table. A source that has to give more than it holds is read a second time.

Every draw depends only on the seed and the ids, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, gcd

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from prepframe.session import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_PASSES = 2
BLOCK_WORDS = 50_000
SHARD_WORDS = 1_000_000
_PART_TEXTS = 5_000


def word_count(text_col: str):
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sizes: list[float], weights: list[float], share: float = SHARE, passes: int = MAX_PASSES) -> list[float]:
    """Share out ``share`` times all sizes by weight, at most ``passes`` times its size to each source.

    What a source can't take goes to the others by weight, until none is above its limit.
    """
    left, targets = share * sum(sizes), [0.0] * len(sizes)
    open_ = [i for i, s in enumerate(sizes) if s > 0]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= passes * sizes[i]]
        for i in full or open_:
            targets[i] = float(passes * sizes[i]) if full else unit * weights[i]
            left -= targets[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def shard_share(shard: int, shards: int, blocks: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """For each source, the first block and the number of blocks that a shard gets."""
    low, high, first, total = 0, shards, np.zeros_like(blocks), int(blocks.sum())
    quota = blocks.copy()
    while high - low > 1:
        middle = (low + high) // 2
        wanted = total * middle // shards - total * low // shards
        draw = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(quota, wanted, method="marginals")
        if shard < middle:
            high, quota = middle, draw
        else:
            low, first, quota = middle, first + draw, quota - draw
    return first, quota


def _stride(blocks: int) -> int:
    """A step that visits every block once, far from its neighbours."""
    step = max(1, int(blocks * 0.618))
    while gcd(step, blocks) > 1:
        step += 1
    return step


def _take(texts: pd.DataFrame) -> pd.DataFrame:
    """Place the texts of one part of a source on its line, and say how often the mix takes each.

    Only the part where the target falls is taken in part: in random order, each text that still fits.
    """
    texts = texts.sort_values(["place", "doc"], kind="stable")
    size = texts["size"].to_numpy()
    begin, whole, target = texts["begin"].iloc[0], texts["source_size"].iloc[0], texts["target"].iloc[0]
    rows = []
    for turn in range(MAX_PASSES):
        room = target - turn * whole - begin
        if room >= size.sum():
            taken = np.ones(len(size), bool)
        elif room <= 0:
            break
        else:
            taken = np.zeros(len(size), bool)
            for i, n in enumerate(size.tolist()):
                if n <= room:
                    taken[i] = True
                    room -= n
            rest = np.flatnonzero(~taken)
            if len(rest) and 2 * room > size[rest].min():  # one more text comes nearer to the target
                taken[rest[np.argmin(size[rest])]] = True
        at = np.minimum(turn * whole + begin + np.cumsum(size * taken) - size * taken, target).astype(np.int64)
        rows.append(pd.DataFrame({"source_no": texts["source_no"], "doc": texts["doc"], "size": size, "turn": turn, "at": at})[taken])
    return pd.concat(rows) if rows else pd.DataFrame({c: [] for c in ("source_no", "doc", "size", "turn", "at")})


class Mix:
    """``texts``: each text with its source's size and target. ``copies``: a row for each time the mix takes a text."""

    def __init__(self, texts: DataFrame, copies: DataFrame):
        self.texts, self.copies = texts, copies


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, block_words: int = BLOCK_WORDS,
             shard_words: int = SHARD_WORDS, seed: int = 7) -> Mix:
    """Choose how often each text enters the mix, and its shard and position there.

    Sources in order of code points, null last, weigh ``weights`` in turn and share ``share`` times all words; none gives
    more than twice its words. Sizes of sources, one row each, pass through the driver. Rows equal in id count as one text
    of the first of their sources. Null and empty texts have size 0 and come along when their part of the source does.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select(F.col(id_col).alias("doc"), F.col(source_col).alias("source"), word_count(text_col).alias("size"))
                        .groupBy("doc").agg(F.min("source").alias("source"), F.sum("size").alias("size")), "sizes")
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect(),
                     key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sources))], share)
    blocks = np.array([int(t // block_words) + 1 for t in targets], np.int64)
    shards = max(1, ceil(sum(targets) / shard_words))
    table = spark.createDataFrame(
        [(r["source"], i, r["size"], t, ceil(r["n"] / _PART_TEXTS)) for i, (r, t) in enumerate(zip(sources, targets))],
        "source string, source_no int, source_size long, target double, parts int")
    known = sized.withColumnRenamed("source", "name")
    known = known.join(table, known["name"].eqNullSafe(table["source"])).drop("name")
    placed = (known.withColumn("place", F.xxhash64(F.lit(seed), "doc"))
              .withColumn("part", F.pmod(F.xxhash64(F.lit(seed + 1), "doc"), F.col("parts")).cast("int")))
    parts = placed.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    before = parts.select("source_no", "part", (F.sum("part_size").over(
        Window.partitionBy("source_no").orderBy("part")) - F.col("part_size")).alias("begin"))
    taken = (placed.join(before, ["source_no", "part"]).groupBy("source_no", "part")
             .applyInPandas(_take, f"source_no int, doc {sized.schema['doc'].dataType.simpleString()}, size long, turn int, at long"))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                first, quota = shard_share(int(shard), shards, blocks, seed)
                for source in np.flatnonzero(quota):
                    slots = first[source] + np.arange(quota[source])
                    yield pd.DataFrame({"source_no": source, "block": slots * _stride(int(blocks[source])) % blocks[source], "shard": shard})

    dealt = spark.range(shards).mapInPandas(deal, "source_no int, block long, shard int")
    copies = (taken.withColumn("block", F.floor(F.col("at") / block_words).cast("long")).join(dealt, ["source_no", "block"])
              .select("doc", "size", "turn", "shard", F.xxhash64(F.lit(seed + 2), "doc", "turn").alias("order")))
    return Mix(known.select(F.col("doc").alias(id_col), "size", "source_size", "target"), copies.withColumnRenamed("doc", id_col))


def mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` as the mix takes them: a text taken twice is there twice, shards one after another, shuffled inside each.

    Columns stay as they are; ``options`` are those of ``plan_mix``.
    """
    copies = plan_mix(docs, id_col, **options).copies.select(F.col(id_col).alias("__doc"), F.col("shard").alias("__shard"), F.col("order").alias("__order"))
    joined = docs.join(copies, docs[id_col].eqNullSafe(copies["__doc"]))
    return joined.repartition("__shard").sortWithinPartitions("__shard", "__order").select(*docs.columns)
