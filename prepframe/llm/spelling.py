"""Spelling variants: words that differ from a much commoner word by one character.

Near words are found with grams of variable length (Li, Wang and Yang, VLDB 2007). A gram begins with two characters and
grows while too many words hold it, so common beginnings give way to longer, rarer grams and no list of words gets long.
One edit changes only some grams of a word; how many at most is worked out for each word. If that is m, a word one edit
away still holds one of any m + 1 grams. So only the lists of a word's m + 1 rarest grams are merged, and the candidates
are verified by their edit distance.

Grams are compared within a length class: words of one length together with those one longer. A gram there has at most
half as many characters as the shorter words, so that one at least outlives every edit: the search misses nothing.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F

from prepframe.llm.words import byte_runs, text_chunks, whole_groups
from prepframe.session import materialize

MIN_LENGTH = 6
MIN_COUNT = 5
MUCH_COMMONER = 5
SHORTEST_GRAM = 2
LONGEST_GRAM = 6
LIST_WORDS = 50  # a gram found more often than this grows
MOST_GROWING = 20_000  # grams of one length that may grow, at most
PAIRS_AT_ONCE = 2_000_000
_ASCII_LETTERS = np.zeros(256, bool)
_ASCII_LETTERS[[*range(65, 91), *range(97, 123)]] = True


def latin_letters(raw: np.ndarray) -> np.ndarray:
    """Marks a-z, A-Z and the two bytes of U+00C0 to U+00FF, of which the first is always 0xC3."""
    two_bytes = raw == 0xC3
    marked = _ASCII_LETTERS[raw] | two_bytes
    marked[1:] |= two_bytes[:-1]
    return marked


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters (A-Z, a-z, U+00C0 to U+00FF) occurs, A-Z in lower case.

    Null and empty texts have no words. Repeated rows count each time.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words, _, _ = byte_runs(chunk.column(0), latin_letters)
            counts = pc.value_counts(words)
            yield pa.record_batch({"word": counts.field(0).cast(pa.string()), "n": counts.field(1)})

    return docs.select(docs[text_col].alias("text")).mapInArrow(work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def growing_grams(words: DataFrame) -> dict[str, int]:
    """Grams that more than ``LIST_WORDS`` places in the words have, with the number of these places.

    The limit rises with the number of words, so that there are never more than ``MOST_GROWING`` grams of a length.
    """
    lengths = F.sequence(F.lit(SHORTEST_GRAM), F.lit(LONGEST_GRAM))
    places = words.select("word", F.explode(lengths).alias("length")).filter(F.char_length("word") >= F.col("length"))
    starts = F.sequence(F.lit(1), F.char_length("word") - F.col("length") + 1)
    counts = (places.select("word", "length", F.explode(starts).alias("start"))
              .groupBy(F.substring("word", F.col("start"), F.col("length")).alias("gram")).agg(F.count("*").alias("n")))
    letters = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    return {r["gram"]: r["n"] for r in counts.filter(F.col("n") > max(LIST_WORDS, letters // MOST_GROWING)).collect()}


def longest_allowed(length: int) -> int:
    """The longest gram in the class of words of this length and one more."""
    return min(length // 2, LONGEST_GRAM)


def decompose(word: str, longest: int, growing: dict[str, int]) -> tuple[list[int], list[int], list[int]]:
    """Starts and ends of the grams of a word, and where the gram from each place ends.

    A gram grows while it is in ``growing``, and is left out if an earlier one holds it.
    """
    starts, ends, all_ends, reach = [], [], [], 0
    for start in range(len(word) - SHORTEST_GRAM + 1):
        end, most = start + SHORTEST_GRAM, min(len(word), start + longest)
        while end < most and word[start:end] in growing:
            end += 1
        all_ends.append(end)
        if end > reach:
            starts.append(start)
            ends.append(end)
            reach = end
    return starts, ends, all_ends


def most_affected(word: str, grams: tuple[list[int], list[int], list[int]], longest: int, tails: set[str]) -> int:
    """How many of the grams one edit can change at most.

    An edit at a character changes the grams with that character, those before it that could grow over it, or lie in one
    that could, and those behind it that a gram growing over it could hold. ``tails`` has all endings of growing grams.
    To put a character in changes no more than to replace the one behind it, or the last one.
    """
    starts, ends, all_ends = grams
    fewest, before = len(starts), 0
    for at in range(len(word)):
        while before < len(all_ends) and before < at and all_ends[before] <= at:
            before += 1
        behind, most = at + 2, min(len(word), at + longest)
        while behind <= most and word[at + 1:behind] in tails:
            behind += 1
        left = min(bisect_right(ends, at), bisect_left(starts, before))
        right = len(starts) - max(bisect_right(starts, at), bisect_right(ends, behind))
        fewest = min(fewest, left + right)
    return len(starts) - fewest


def _gram_lists(batches: Iterator[pa.RecordBatch], growing: dict[str, int], min_length: int) -> Iterator[pa.RecordBatch]:
    """A row for each list that a word stands in, and for each list it asks (``asks``).

    ``list`` is a hash of the length class, the word's length, and the place and text of the gram. A list is asked by words
    of the shorter length of its class only. Each bit of ``odd`` tells whether some letters occur an odd number of times.
    """
    tails = {g[i:] for g in growing for i in range(1, len(g))}
    name = lambda shorter, length, start, gram: xxhash.xxh64_intdigest(f"{shorter} {length} {start} {gram}") - (1 << 63)
    for batch in batches:
        lists, asks, counts, odd = [], [], [], []
        for word in batch.column(0).to_pylist():
            before, length = len(lists), len(word)
            for shorter in range(max(min_length, length - 1), length + 1):
                grams = decompose(word, longest_allowed(shorter), growing)
                lists += [name(shorter, length, start, word[start:end]) for start, end in zip(*grams[:2])]
            asks += [False] * (len(lists) - before)
            rare = sorted(zip(*grams[:2]), key=lambda g: growing.get(word[g[0]:g[1]], 0))
            for start, end in rare[:most_affected(word, grams, longest_allowed(length), tails) + 1]:
                gram = word[start:end]
                lists += [name(length, length, start, gram), name(length, length + 1, start, gram), name(length, length + 1, start + 1, gram)]
            asks += [True] * (len(lists) - len(asks))
            counts.append(len(lists) - before)
            odd.append(reduce(lambda bits, letter: bits ^ 1 << ord(letter) % 63, word, 0))
        rows = np.repeat(np.arange(len(counts)), counts)
        yield pa.record_batch({"list": pa.array(lists, pa.int64()), "asks": pa.array(asks, pa.bool_()), "odd": np.array(odd, np.int64)[rows],
                               "word": batch.column(0).take(pa.array(rows)), "n": batch.column(1).take(pa.array(rows))})


def _merge_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates: each asking word with the words of the list whose letters differ by two at most.

    Rows come sorted by ``list``; pairs are made and thinned out in blocks of bounded size.
    """
    for table in whole_groups(batches, ["list"]):
        table = table.combine_chunks()
        lists, asks, odd = (np.asarray(table[c]) for c in ("list", "asks", "odd"))
        held, asking = np.flatnonzero(~asks), np.flatnonzero(asks)
        first = np.searchsorted(lists[held], lists[asking], "left")
        sizes = np.searchsorted(lists[held], lists[asking], "right") - first
        total = np.cumsum(sizes)
        begin = 0
        while begin < len(asking):
            end = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + PAIRS_AT_ONCE, "right")))
            size = sizes[begin:end]
            left = np.repeat(asking[begin:end], size)
            right = held[np.arange(len(left)) + np.repeat(first[begin:end] - np.cumsum(size) + size, size)]
            alike = np.bitwise_count(odd[left] ^ odd[right]) <= 2
            left, right = pa.array(left[alike]), pa.array(right[alike])
            yield pa.record_batch({"word": table["word"].take(left).combine_chunks(), "n": table["n"].take(left).combine_chunks(),
                                   "near": table["word"].take(right).combine_chunks(), "near_n": table["n"].take(right).combine_chunks()})
            begin = end


def near_words(words: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """All pairs of words that differ by one character put in, left out or replaced, each pair once.

    ``words`` has different words of at least ``min_length`` (6 or more) characters in ``word`` and their counts in ``n``.
    Returns ``word``, ``n``, ``near`` and ``near_n``.
    """
    growing = growing_grams(words)
    lists = words.select("word", "n").mapInArrow(lambda b: _gram_lists(b, growing, min_length), "list long, asks boolean, odd long, word string, n long")
    candidates = (lists.repartition("list").sortWithinPartitions("list")
                  .mapInArrow(_merge_lists, "word string, n long, near string, near_n long"))
    return (candidates.filter((F.char_length("word") < F.char_length("near")) | (F.col("word") < F.col("near")))
            .filter(F.levenshtein("word", "near", 1) == 1).distinct())


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last form that the forms of a word lead to. Each round doubles the steps taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(counts: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, times: int = MUCH_COMMONER) -> DataFrame:
    """The usual form of each word, if it has one: the commonest near word, when at least ``times`` as common.

    ``counts`` has words in ``word`` and how often they occur in ``n``; counts of a repeated word add up, null words are
    left out. Only words of at least ``min_length`` characters (6 or more) and ``min_count`` occurrences take part. Returns
    ``word``; ``form`` (null if none; of equally common ones the first by code points); ``root``, the last form that forms
    lead to, or the word itself; ``n``; ``n_near``, the number of near words; and ``form_n``.
    """
    words = materialize(counts.filter(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
                        .filter(F.col("n") >= min_count), "words")
    pairs = materialize(near_words(words, min_length), "near_words")
    both = pairs.union(pairs.select("near", "near_n", "word", "n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    found = (words.join(best, "word", "left").withColumn("best_n", -F.col("best.col1"))
             .withColumn("usual", F.col("best_n") >= times * F.col("n")))
    found = materialize(found.select("word", F.when(F.col("usual"), F.col("best.near")).alias("form"), "n",
                                     F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                     F.when(F.col("usual"), F.col("best_n")).alias("form_n")), "forms")
    roots = _follow(found.filter("form is not null"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
