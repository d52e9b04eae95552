"""Language of whole texts, by known words first and by ever shorter character n-grams for the others.

A known word counts with its log frequency in each language. An unseen word is cut into its longest n-grams;
each n-gram that was never seen either is replaced by the two shorter ones inside it, down to single letters.
The word counts with the mean of what is found.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

MAX_GRAM = 5
TEXTS_PER_LANGUAGE = 3000
MAX_WORDS = 60_000
_WORDS = re.compile(r"[^\W\d_]+")
_FORGET_AFTER = 300_000


def letters_only(text: str | None) -> list[str]:
    """The lower-cased runs of letters of a text; signs for numbers such as ½ are no letters."""
    return [word for word in _WORDS.findall(text.lower()) if not word.isnumeric()] if text else []


class LanguageModel:
    """Log frequencies of words and n-grams: a row for each in ``rates``, a column per language."""

    def __init__(self, counts: dict[str, np.ndarray], languages: list[str]):
        self.languages = languages
        self.words = {word: row for row, word in enumerate(counts, start=1)}  # row 0 is for letters never seen
        self.grams: dict[str, int] = {}
        self.backed: dict[str, tuple[int, ...]] = {}
        by_word = np.array(list(counts.values()), float).reshape(len(counts), len(languages))
        inside = [[self.grams.setdefault(gram, len(self.grams)) for gram in self._all_grams(word)] for word in counts]
        by_gram = np.zeros((len(self.grams), len(languages)))
        np.add.at(by_gram, np.fromiter(chain.from_iterable(inside), np.int64), np.repeat(by_word, [len(i) for i in inside], axis=0))
        sizes = np.fromiter(map(len, self.grams), np.int64, len(self.grams))
        for size in np.unique(sizes):
            by_gram[sizes == size] = self._log_rates(by_gram[sizes == size])
        self.rates = np.concatenate([np.zeros((1, len(languages))), self._log_rates(by_word), by_gram]).astype(np.float32)
        self.grams = {gram: 1 + len(counts) + i for gram, i in self.grams.items()}

    @staticmethod
    def _log_rates(counts: np.ndarray) -> np.ndarray:
        smooth = counts + 0.1
        return np.log(smooth / smooth.sum(axis=0, keepdims=True))

    @staticmethod
    def _all_grams(word: str) -> Iterator[str]:
        padded = f"^{word}$"
        for size in range(1, MAX_GRAM + 1):
            for i in range(len(padded) - size + 1):
                yield padded[i:i + size]

    def _back_off(self, gram: str) -> tuple[int, ...]:
        """Rows that stand for an n-gram; remembered for the next word."""
        found = self.backed.get(gram)
        if found is None:
            if gram in self.grams:
                found = (self.grams[gram],)
            else:
                found = self._back_off(gram[:-1]) + self._back_off(gram[1:]) if len(gram) > 1 else (0,)
            if len(self.backed) > _FORGET_AFTER:
                self.backed.clear()
            self.backed[gram] = found
        return found

    def _rows(self, word: str) -> list[int]:
        if word in self.words:
            return [self.words[word]]
        padded = f"^{word}$"
        size = min(MAX_GRAM, len(padded))
        rows: list[int] = []
        for i in range(len(padded) - size + 1):
            rows += self._back_off(padded[i:i + size])
        return rows

    def score(self, words: list[str]) -> np.ndarray:
        """Evidence of each word for each language."""
        rows = [self._rows(word) for word in words]
        starts = np.cumsum([0] + [len(r) for r in rows[:-1]])
        flat = np.fromiter(chain.from_iterable(rows), np.int64)
        known = np.add.reduceat((flat > 0).astype(np.float32), starts)
        return np.add.reduceat(self.rates[flat], starts, axis=0) / np.maximum(known, 1)[:, None]


class _Scores(dict):
    """Row numbers of words in a growing matrix of scores."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.rows = np.empty((4096, len(model.languages)), np.float32)

    def of_text(self, words: list[str]) -> np.ndarray:
        if len(self) > _FORGET_AFTER:
            self.clear()
        new = [word for word in set(words) if word not in self]
        if new:
            first, end = len(self), len(self) + len(new)
            if end > len(self.rows):
                self.rows = np.concatenate([self.rows[:first], np.empty((end, self.rows.shape[1]), np.float32)])
            self.rows[first:end] = self.model.score(new)
            self.update(zip(new, range(first, end)))
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.rows[rows].sum(axis=0, dtype=np.float64)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  texts_per_language: int = TEXTS_PER_LANGUAGE, max_words: int = MAX_WORDS) -> LanguageModel:
    """Learn a model from rows with a text and a language.

    About ``texts_per_language`` texts of each language are read, picked by a hash of the text, and the
    ``max_words`` words with the highest frequency in any language are kept, so the model has the same size for any number
    of rows. Repeated rows are read together or not at all.
    Rows with a null text or language teach nothing; without any row the model knows no language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({}, [])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, Counter] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen.setdefault(lang, Counter()).update(letters_only(text))
            for lang, words in seen.items():
                yield pa.record_batch({"lang": [lang] * len(words), "word": pa.array(words.keys(), pa.string()), "n": pa.array(words.values(), pa.int64())})

    languages = sorted(sizes)
    totals = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    rates = F.array_max(F.array(*[F.col(f"n{i}") / min(texts_per_language, sizes[lang]) for i, lang in enumerate(languages)]))
    words = (sample.mapInArrow(count, "lang string, word string, n long").groupBy("word").agg(*totals)
             .orderBy(rates.desc(), "word").limit(max_words).toArrow())
    counts = np.column_stack([np.asarray(words[f"n{i}"]) for i in range(len(languages))])
    return LanguageModel(dict(zip(words["word"].to_pylist(), counts)), languages)


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and its probability ``score`` for each whole text, one row per row of ``docs``.

    Texts that are null or have no letter, and all texts if the model knows no language, get ``und`` with score 0.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _Scores(model)
        for batch in batches:
            names, sure = [], []
            for text in batch.column(1):
                words = letters_only(text.as_py())
                if not words or not model.languages:
                    names.append("und")
                    sure.append(0.0)
                    continue
                total = scores.of_text(words)
                best = int(total.argmax())
                names.append(model.languages[best])
                sure.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.record_batch({"id": batch.column(0), "lang_pred": pa.array(names, pa.string()), "score": pa.array(sure, pa.float64())})

    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = picked.schema[0].dataType.simpleString()
    return picked.mapInArrow(work, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
