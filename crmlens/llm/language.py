"""Language identification with averaged subword embeddings.

A word's character n-grams are hashed into a table of vectors; a text is the
mean of its n-grams' vectors, and a linear softmax turns that into languages.
Both layers are trained by stochastic gradient descent. As everything before
the softmax is a sum, a trained model gives each word one small vector of
scores, and a text of any length is scored by adding those up.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.llm.samples import about
from crmlens.llm.words import WordRecords
from crmlens.session import ship_code

BUCKETS = 1 << 15
SIZE = 16
WINDOW = 48  # n-grams per training example
UNDETERMINED = "und"


class _GramBuckets(dict):
    """``n-gram -> bucket``. Short n-grams are few, so each is hashed once."""

    def __missing__(self, gram: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[gram] = zlib.crc32(gram.encode("utf-8", "surrogatepass")) % BUCKETS
        return self[gram]


_BUCKET = _GramBuckets()


def _letters(word: str) -> str:
    inner = word.strip(punctuation).lower()
    return inner if inner.isalpha() else "".join(c for c in inner if c.isalpha())


def ngram_buckets(word: str) -> list[int]:
    """The hashed n-grams of 1 to 4 letters of a word, its edges marked; none without a letter."""
    word = _letters(word)
    if not word:
        return []
    marked = f"<{word}>"
    return [_BUCKET[marked[k : k + n]] for n in (1, 2, 3, 4) for k in range(len(marked) - n + 1)]


@dataclass
class LanguageModel:
    languages: list[str]
    vectors: np.ndarray  # BUCKETS x SIZE
    weights: np.ndarray  # SIZE x languages
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0  # scores below it are rejected

    def word_record(self, word: str) -> bytes:
        """A word's summed scores per language and its number of n-grams."""
        grams = ngram_buckets(word)
        record = np.empty(len(self.languages) + 1, "<f4")
        record[:-1], record[-1] = self.scores.take(grams, 0).sum(0) if grams else 0, len(grams)
        return record.tobytes()

    @functools.cached_property
    def records(self) -> WordRecords:
        """Each word's record. Kept with the model, so that a Python worker's tasks share them."""
        plain = WordRecords(self.word_record, 500_000)
        # Capitals and marks don't matter, so such words share the plain word's record.
        return WordRecords(lambda word: plain[_letters(word)], 500_000)

    @functools.cached_property
    def scores(self) -> np.ndarray:
        """What each n-gram adds to each language's score."""
        return self.vectors @ self.weights

    def probabilities(self, summed: np.ndarray) -> np.ndarray:
        """Per row of summed word records, the calibrated probability of each language."""
        logits = (summed[:, :-1] / np.maximum(summed[:, -1:], 1) + self.bias) / self.temperature
        shares = np.exp(logits - logits.max(1, keepdims=True))
        return shares / shares.sum(1, keepdims=True)


def _examples(texts: list[str], rng: np.random.Generator) -> Iterator[list[int]]:
    """Stretches of a text's n-grams, from all over it."""
    for text in texts:
        words = text.split()
        for at in rng.integers(0, max(1, len(words)), 6):
            grams: list[int] = []
            for word in words[at : at + 12]:
                grams += ngram_buckets(word)
            yield grams


def fit_language_model(texts: list[str], labels: list[str], rejected: float = 0.005, seed: int = 7) -> LanguageModel:
    """Train on three quarters of the texts; set the temperature and the rejection score on the rest.

    ``rejected`` is the share of known texts that may fall below the rejection score.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    model = LanguageModel(
        languages, rng.normal(0, 0.1, (BUCKETS, SIZE)), np.zeros((SIZE, len(languages))), np.zeros(len(languages))
    )
    if not languages:
        return model
    examples, answers = [], []
    for text, label in zip(texts, labels, strict=True):
        for grams in _examples([text], rng):
            if grams:
                examples.append(rng.choice(grams, WINDOW))
                answers.append(languages.index(label))
    grams, answer = np.array(examples or np.zeros((0, WINDOW)), np.int64), np.array(answers, np.int64)
    order = rng.permutation(len(answer))
    checked, taught = order[: len(order) // 4], order[len(order) // 4 :]
    for epoch in range(4):
        for batch in np.array_split(rng.permutation(taught), max(1, len(taught) // 64)):
            if not batch.size:
                continue
            mean = model.vectors[grams[batch]].mean(1)
            logits = mean @ model.weights + model.bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(batch.size), answer[batch]] -= 1
            rate = 0.5 * (1 - epoch / 5) / batch.size
            back = error @ model.weights.T
            model.weights -= rate * 4 * mean.T @ error
            model.bias -= rate * error.sum(0)
            np.subtract.at(model.vectors, grams[batch].ravel(), np.repeat(back * rate * 4, WINDOW, axis=0))
    if checked.size:
        logits = model.vectors[grams[checked]].mean(1) @ model.weights + model.bias

        def loss(temperature: float) -> float:
            scaled = logits / temperature
            top = scaled.max(1)
            norm = top + np.log(np.exp(scaled - top[:, None]).sum(1))
            return float(np.mean(norm - scaled[np.arange(checked.size), answer[checked]]))

        model.temperature = float(min(np.geomspace(0.2, 5, 41), key=loss))
        scaled = np.exp((logits - logits.max(1, keepdims=True)) / model.temperature)
        model.least = float(np.quantile(scaled.max(1) / scaled.sum(1), rejected))
    return model


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows: int = 4000, id_col: str = "doc_id") -> LanguageModel:
    """Fit a model on about ``rows`` of the labelled rows; null texts and labels teach nothing. The id only helps to choose rows."""
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sample = about(known, rows, F.col(text_col), F.col(id_col)).select(text_col, lang_col).toPandas()
    return fit_language_model(sample[text_col].tolist(), sample[lang_col].tolist())


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score, accepted)`` per row of ``docs``, from whole texts.

    A null text, one without letters, or any text under a model that knows no language is ``und``
    with score 0. ``accepted`` is false where the score is below what the model's own languages reach.
    Repeated rows are repeated; other columns play no part.
    """
    ship_code(docs.sparkSession)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        words, width = model.records, len(model.languages) + 1
        for batch in batches:
            summed = np.zeros((batch.num_rows, width))
            for row, text in enumerate(batch.column(1)):
                found = (text.as_py() or "").split()
                summed[row] = np.frombuffer(words.join(found), "<f4").reshape(-1, width).sum(0, dtype=np.float64)
            known = (summed[:, -1] > 0) & (width > 1)
            best, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            if known.any():
                shares = model.probabilities(summed[known])
                best[known], score[known] = shares.argmax(1), shares.max(1)
            names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
            accepted = known & (score >= model.least)
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(accepted)]
            yield pa.record_batch(columns, ["id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, "id long, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)
