"""Phrases whose words occur together far more often than apart, found from exact counts of word sequences.

Counts are laid out as streams, as n-gram language models are estimated on disk (Heafield et al., ACL 2013). Once in the
order of the first words and once in that of the last words, one pass meets every phrase right behind all its beginnings
(or endings) and right before all its extensions, so their counts are picked up in lockstep, without looking anything up.

Counting takes two passes over the texts: words and pairs of words, then longer phrases whose pairs are all common. A bit
map of common pairs tells the second pass what to leave out; pairs that share a bit with a common one are counted in vain,
but never the other way round. Its size is fixed, so on larger corpora it sorts out less and the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from prepframe.llm.words import byte_runs, text_bytes, text_chunks, word_hashes
from prepframe.session import materialize

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
COVERED_PERCENT = 80
SCALE = 2_000_000
MAP_BITS = 26
SHARD_BYTES = 2_000_000  # text counted at once in a task
_COUNTS = "lang string, phrase string, n long"
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_BREAKS
_WORD[[0x20, 0x09]] = False
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _bits(langs: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bit of each pair of words in the map of common pairs, from hashes of language and words."""
    mixed = ((langs * _MIX ^ first) * _MIX ^ second) * _MIX
    return (mixed ^ mixed >> np.uint64(31)) * _MIX >> np.uint64(64 - MAP_BITS)


class _Shard:
    """The words of some texts in order, with numbers for the languages and the different words."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        self.words, owner, begins = byte_runs(texts, lambda raw: _WORD[raw])
        coded, lang = self.words.dictionary_encode(), langs.dictionary_encode()
        self.kinds, self.ids = coded.dictionary, np.asarray(coded.indices).astype(np.int64)
        self.lang_names, self.langs = lang.dictionary, np.asarray(lang.indices).astype(np.int64)[owner]
        breaks = np.cumsum(_BREAKS[text_bytes(texts)[0]])
        self.piece = breaks[begins] + owner

    def totals(self) -> pa.RecordBatch:
        """The number of words of each language, as the count of the phrase without words."""
        n = np.bincount(self.langs, minlength=len(self.lang_names))
        return pa.record_batch({"lang": self.lang_names, "phrase": pa.array([""] * len(n), pa.string()), "n": n.astype(np.int64)})

    def longer(self, at: np.ndarray, code: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
        """Count the phrases of so many words that begin at the places ``at``, where there are enough in the piece.

        ``code`` numbers the words before the last one at each place. Returns the places left, their new numbers and the counts.
        """
        last = at + words - 1
        whole = last < len(self.ids)
        whole[whole] = self.piece[last[whole]] == self.piece[at[whole]]
        at, code, last = at[whole], code[whole], last[whole]
        _, first, code, n = np.unique(code * len(self.kinds) + self.ids[last], return_index=True, return_inverse=True, return_counts=True)
        example = at[first]
        parts = [self.words.take(pa.array(example + i)) for i in range(words)]
        phrase = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary())).cast(pa.string())
        return at, code, pa.record_batch({"lang": self.lang_names.take(pa.array(self.langs[example])), "phrase": phrase, "n": n.astype(np.int64)})

    def common_pairs(self, common: np.ndarray) -> np.ndarray:
        """Whether each word and the next one have their bit in the map."""
        hashes = word_hashes(self.kinds.to_pylist())[self.ids]
        langs = word_hashes(self.lang_names.cast(pa.binary()).to_pylist())[self.langs]
        bits = _bits(langs[:-1], hashes[:-1], hashes[1:])
        return np.append((common[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool), False)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
    for chunk in text_chunks(batches, most_bytes=SHARD_BYTES):
        shard = _Shard(chunk.column("lang"), chunk.column("text"))
        if len(shard.ids):
            yield shard
        pa.default_memory_pool().release_unused()  # what a shard took goes back to the system before the next one


def _small(counts: pa.RecordBatch, rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Cut counts into batches that take little memory on their way to Spark."""
    return (counts.slice(i, rows) for i in range(0, counts.num_rows, rows))


def _short_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches):
        yield shard.totals()
        at, code = np.arange(len(shard.ids)), shard.langs
        for words in (1, 2):
            at, code, counts = shard.longer(at, code, words)
            yield from _small(counts)


def _long_phrases(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches):
        good = shard.common_pairs(common)
        at = np.flatnonzero(good[:-1] & good[1:])
        code = np.unique((shard.langs[at] * len(shard.kinds) + shard.ids[at]) * len(shard.kinds) + shard.ids[at + 1], return_inverse=True)[1]
        for words in range(3, MAX_WORDS + 1):
            at, code, counts = shard.longer(at, code, words)
            yield from _small(counts)
            further = good[np.minimum(at + words - 1, len(good) - 1)]
            at, code = at[further], code[further]


def _pair_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [p.encode().split(b" ") for p in batch.column(1).to_pylist()]
        langs = word_hashes([t.encode() for t in batch.column(0).to_pylist()])
        bits = _bits(langs, word_hashes([p[0] for p in pairs]), word_hashes([p[1] for p in pairs]))
        yield pa.record_batch({"bit": bits.astype(np.int64)})


def _map_of_pairs(pairs: DataFrame) -> np.ndarray:
    """The bit map of the given pairs; at most 2 ** MAP_BITS bits come to the Python process."""
    found = np.zeros((1 << MAP_BITS - 15, 1 << 12), np.uint8)
    parts = (pairs.select("lang", "phrase").mapInArrow(_pair_bits, "bit long")
             .groupBy(F.shiftright("bit", 15).alias("part")).agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(32767)).alias("bits")))
    for row in parts.collect():
        found[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for all sequences of 1 to 4 words that occur ``min_count`` times or more in a language.

    Texts are cut at ``.,;:!?`` and line ends into pieces, these at spaces and tabs into words, A-Z in lower case; no phrase
    goes beyond its piece. The empty phrase counts all words of a language. Null languages are ``und``; null texts are empty.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= min_count) | (F.col("phrase") == ""))

    short = materialize(summed(texts.mapInArrow(_short_phrases, _COUNTS)), "short_phrases")
    common = docs.sparkSession.sparkContext.broadcast(_map_of_pairs(short.filter(F.instr("phrase", " ") > 0)))
    return short.union(materialize(summed(texts.mapInArrow(lambda b: _long_phrases(b, common.value), _COUNTS)), "long_phrases"))


def _in_lockstep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each phrase with the counts of its beginnings (``parts``) and its commonest extension by a word (``longer``).

    Rows come in the order of their words, so the beginnings of a phrase are those still open when it comes.
    """
    opened: list[dict] = []

    def close(most: int) -> list[dict]:
        closed = opened[most:]
        del opened[most:]
        return closed

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("parts", pa.list_(pa.int64())),
                                                           ("longer", pa.int64()), ("n", pa.int64())]))

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            words = row["words"]
            same = 0
            while same < len(opened) and same < len(words) - 1 and opened[same]["lang"] == row["lang"] and opened[same]["words"][-1] == words[same]:
                same += 1
            done += close(same)
            if opened:
                opened[-1]["longer"] = max(opened[-1]["longer"], row["n"])
            opened.append(row | {"parts": [o["n"] for o in opened], "longer": 0})
        yield batch_of(done)
    yield batch_of(close(0))


def _stream(phrases: DataFrame, words: Column) -> DataFrame:
    """Sort the phrases by ``words`` over the cluster and walk along them; all with one first word come to one task."""
    return (phrases.select("lang", words.alias("words"), "n").repartitionByRange("lang", F.col("words")[0]).sortWithinPartitions("lang", "words")
            .mapInArrow(_in_lockstep, "lang string, words array<string>, parts array<long>, longer long, n long"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language by how firmly they hold together.

    Cutting a phrase with ``a`` occurrences in two parts with ``l`` and ``r`` gives the score 2,000,000 a / (l + r), rounded
    down; the lowest one counts (of equal ones the earliest cut). Phrases that occur at least ``min_count`` times take part,
    but not those that lie in a longer one with 80 % of their occurrences or more. Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``. Ties go to the higher ``a``, then to the first phrase.
    See :func:`phrase_counts` for words, pieces and nulls; repeated rows count each time.
    """
    counts = phrase_counts(docs, text_col, lang_col, min_count)
    phrases = counts.filter("phrase != ''").select("lang", F.split("phrase", " ").alias("words"), "n")
    forward = _stream(phrases, F.col("words")).filter("size(words) > 1").select("lang", "words", F.col("n").alias("a"), F.col("parts").alias("lefts"), F.col("longer").alias("to_right"))
    backward = _stream(phrases, F.reverse("words")).filter("size(words) > 1").select("lang", F.reverse("words").alias("words"), F.col("parts").alias("rights"), F.col("longer").alias("to_left"))
    cuts = F.expr(f"""array_min(transform(sequence(1, size(words) - 1), k -> named_struct(
        'score', cast({SCALE} as decimal(18, 0)) * cast(a as decimal(19, 0))
                 div (cast(lefts[k - 1] as decimal(19, 0)) + cast(rights[size(words) - k - 1] as decimal(19, 0))),
        'k', k, 'l', lefts[k - 1], 'r', rights[size(words) - k - 1])))""")
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    covered = F.greatest(wide("to_right"), wide("to_left")) * 100 >= wide("a") * COVERED_PERCENT
    scored = (forward.hint("merge").join(backward, ["lang", "words"]).filter(~covered).withColumn("cut", cuts)
              .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    totals = counts.filter("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
