"""Language identification: known words first, then ever shorter character n-grams."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.staging import sample_rows

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
SAMPLE_PER_LANGUAGE = 500
SMOOTHING = 0.5
UNKNOWN = "und"
# Each task keeps the scores of the first so many words it meets, which include all frequent ones.
REMEMBERED_WORDS = 200_000


def words_of(text: str) -> list[str]:
    return LETTERS.findall(text.lower())


def grams(word: str, length: int) -> list[str]:
    """Character n-grams of a word with a space at both ends."""
    padded = f" {word} "
    return [padded[i : i + length] for i in range(len(padded) - length + 1)]


class LanguageModel:
    """Log frequencies of words and of n-grams in each language.

    ``counts`` maps (kind, term) to counts by language; kind 0 is a word, kind
    n an n-gram.  Frequencies are smoothed, so a term unseen in one language
    is merely unlikely there.
    """

    def __init__(self, counts: dict[tuple[int, str], dict[str, int]]):
        self.languages = sorted({language for by in counts.values() for language in by})
        column = {language: i for i, language in enumerate(self.languages)}
        # Row numbers of the words (0) and of the n-grams of each length.
        self.rows: list[dict[str, int]] = [{} for _ in range(LONGEST_GRAM + 1)]
        for row, (kind, term) in enumerate(counts):
            self.rows[kind][term] = row
        table = np.full((len(counts), len(self.languages)), SMOOTHING)
        for row, by in enumerate(counts.values()):
            for language, count in by.items():
                table[row, column[language]] += count
        kinds = np.array([kind for kind, _ in counts], dtype=int)
        for kind in np.unique(kinds):
            table[kinds == kind] /= table[kinds == kind].sum(axis=0)
        self.scores = np.log(table).astype(np.float32)

    def evidence(self, word: str) -> list[int]:
        """The rows that speak for a word: its own, or those of its longest known n-grams."""
        known = self.rows[0].get(word)
        if known is not None:
            return [known]
        for length in range(LONGEST_GRAM, 0, -1):
            table = self.rows[length]
            rows = [table[gram] for gram in grams(word, length) if gram in table]
            if rows:
                return rows
        return []

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Mean log-likelihood of each word's evidence by language; zeros without any."""
        rows = [self.evidence(word) for word in words]
        sizes = np.array([len(r) for r in rows])
        scores = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        found = np.flatnonzero(sizes)
        if found.size:
            starts = np.r_[0, np.cumsum(sizes[found])[:-1]]
            taken = self.scores[[row for r in rows for row in r]]
            scores[found] = np.add.reduceat(taken, starts, axis=0) / sizes[found, None]
        return scores


class Scorer:
    """Predicts languages and remembers word scores, so a frequent word is looked up once a task."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows: dict[str, int] = {}
        self.table = np.empty((REMEMBERED_WORDS, len(model.languages)), dtype=np.float32)

    def word_scores(self, words: list[str]) -> np.ndarray:
        rows = np.fromiter(map(self.rows.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        scores = self.table[rows]
        fresh = np.flatnonzero(rows < 0)
        if fresh.size:
            scores[fresh] = self.model.word_scores([words[i] for i in fresh])
            kept = fresh[: REMEMBERED_WORDS - len(self.rows)]
            at = len(self.rows)
            self.table[at : at + kept.size] = scores[kept]
            self.rows.update(zip([words[i] for i in kept], range(at, at + kept.size)))
        return scores

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood."""
        counts = Counter(words_of(text or ""))
        if not self.model.languages or not any(char.isalpha() for word in counts for char in word):
            return UNKNOWN, 0.0
        total = np.fromiter(counts.values(), dtype=np.float64, count=len(counts)) @ self.word_scores(list(counts)).astype(np.float64)
        best = int(np.argmax(total))
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def learn_languages(labelled: DataFrame, row_id: str, text: str, lang: str, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Count words and n-grams over a sample of labelled texts.

    Rows without a language are left out.  At most ``per_language`` documents
    of each language are used, picked by a hash of their ids, which bounds the
    model that every task holds.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for language, texts in frame.groupby("lang")["text"]:
                words = Counter(word for text in texts for word in words_of(text))
                rows = Counter({(0, word): n for word, n in words.items()})
                for word, n in words.items():
                    for length in range(1, LONGEST_GRAM + 1):
                        for gram in grams(word, length):
                            rows[length, gram] += n
                kinds, terms = zip(*rows) if rows else ((), ())
                yield pd.DataFrame({"kind": kinds, "term": terms, "lang": language, "n": list(rows.values())})

    rows = labelled.select(F.col(row_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).filter("lang is not null")
    sample = sample_rows(rows, "id", per_language, within="lang").filter("text is not null").select("lang", "text")
    counted = sample.mapInPandas(count, "kind int, term string, lang string, n long").groupBy("kind", "term", "lang").agg(F.sum("n").alias("n"))
    counts: dict[tuple[int, str], dict[str, int]] = {}
    for row in counted.toLocalIterator():
        counts.setdefault((row["kind"], row["term"]), {})[row["lang"]] = row["n"]
    return LanguageModel(counts)


def language_of(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column expression over ``docs``: (``lang``, ``score``) of each whole text.

    ``lang`` is one of the learnt languages, or ``und`` with score 0 where the
    text is null or has no letter, or where no language was learnt.  ``score``
    lies between 0 and 1.  A tie goes to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.DataFrame([scorer.predict(text) for text in texts], columns=["lang", "score"])

    # Otherwise a filter on the result would score every text once more.
    return predict.asNondeterministic()(F.col(text))
