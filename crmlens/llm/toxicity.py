"""Toxic spans and scores with a linear-chain conditional random field.

The field tags each word as toxic or not. Its word features are the word itself
and its first and last letters, hashed; neighbouring tags are linked. Documents
carry one label each, so words are labelled from them first: a feature is an
offence if it occurs in toxic documents far more often than chance allows, and
the words that have it are toxic in a toxic document. Forward-backward gives
each word's probability, and a document's score comes from its likeliest word.

Chains are stretches of 64 words, which keeps a text of any length in a matrix.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.llm.samples import about, in_parts, small_batches
from crmlens.llm.words import WordRecords
from crmlens.session import ship_code

BUCKETS = 1 << 18
CHAIN = 64
FEATURES = 6
SPAN_PROBABILITY = 0.5
_EDGES = re.compile(r"^\W+|\W+$")
_TOKEN = re.compile(r"\S+")


def word_features(word: str) -> list[int]:
    """Bucket 0 for every word, then its hashed form, beginnings and ending; short words repeat bucket 0."""
    word = _EDGES.sub("", word.lower())
    parts = [f"={word}", *(f"{n}<{word[:n]}" if len(word) > n else "" for n in (4, 5, 6)), f">{word[-4:]}" if len(word) > 4 else ""]
    return [0, *(1 + zlib.crc32(p.encode("utf-8", "surrogatepass")) % (BUCKETS - 1) if word and p else 0 for p in parts)]


@dataclass
class ToxicityModel:
    weights: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, np.float32))
    links: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 1.0
    shift: float = 0.0

    def word_record(self, word: str) -> bytes:
        return np.float32(self.weights[word_features(word)].sum()).tobytes()

    def score(self, highest: np.ndarray) -> np.ndarray:
        """Document scores from the log-odds of each document's likeliest word."""
        return 1 / (1 + np.exp(-np.clip(self.slope * highest + self.shift, -50, 50)))


def _marginals(emission: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over rows of ``emission``, the toxic tag's advantage at each word.

    Returns the log-odds of the toxic tag at each word and the log-odds messages from the left.
    """

    def step(odds: np.ndarray, links: np.ndarray) -> np.ndarray:
        return np.logaddexp(links[0, 1], odds + links[1, 1]) - np.logaddexp(links[0, 0], odds + links[1, 0])

    ahead, behind = np.zeros_like(emission), np.zeros_like(emission)
    for t in range(1, emission.shape[1]):
        ahead[:, t] = step(ahead[:, t - 1] + emission[:, t - 1], links)
    for t in range(emission.shape[1] - 2, -1, -1):
        behind[:, t] = step(behind[:, t + 1] + emission[:, t + 1], links.T)
    return ahead + emission + behind, ahead + emission


def chain_odds(emission: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Log-odds of the toxic tag for a sequence of any length, chain by chain."""
    padded = np.zeros(-(-emission.size // CHAIN) * CHAIN)
    padded[: emission.size] = emission
    return _marginals(padded.reshape(-1, CHAIN), links)[0].ravel()[: emission.size]


def _offences(seen: np.ndarray, share: float) -> np.ndarray:
    """Which features mark toxic documents beyond chance, allowing for how many features are tried.

    ``seen[label]`` counts the documents of a label that have a feature; ``share`` of all are toxic.
    """
    clean, toxic = seen
    needed = np.log(max(2, np.count_nonzero(toxic))) + 4
    return (toxic * np.log(1 / share) - 4 * clean > needed) & (toxic > 20 * clean)


def pair_shares(emission: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The probability of each pair of tags at neighbouring words: rows of ``emission``, left word, left tag, right tag."""
    odds, forward = _marginals(emission, links)
    backward = odds - forward + emission
    joint = np.zeros((*forward[:, 1:].shape, 2, 2)) + links
    joint[..., 1, :] += forward[:, :-1, None]
    joint[..., :, 1] += backward[:, 1:, None]
    joint = np.exp(joint - joint.max((-1, -2), keepdims=True))
    return joint / joint.sum((-1, -2), keepdims=True)


def fit_toxicity_model(texts: list[str], toxic: list[int], seed: int = 5, most_chains: int = 12_000) -> ToxicityModel:
    """Train on labelled texts, the field itself on at most ``most_chains`` of their chains, drawn at random. Without texts of both labels, every score is the share of toxic ones."""
    rng, label, model = np.random.default_rng(seed), np.array(toxic, float), ToxicityModel()
    if not label.size or label.min() == label.max():
        model.slope, model.shift = 0.0, 0.0 if not label.size else 4.0 * (2 * label[0] - 1)
        return model
    known: dict[str, int] = {}
    table = array("i")
    documents = []
    for text in texts:
        words = text.split()
        for word in words:
            if word not in known:
                known[word] = len(known)
                table.extend(word_features(word))
        documents.append(np.array([known[w] for w in words], np.int32))
    blank = len(known)  # fills up chains
    known.clear()
    table.extend([0] * FEATURES)
    features = np.frombuffer(table, np.int32).reshape(-1, FEATURES)
    seen = np.zeros((2, BUCKETS))
    for words, is_toxic in zip(documents, label, strict=True):
        seen[int(is_toxic), np.unique(features[words])] += 1
    seen[:, 0] = 0
    marked = _offences(seen, label.mean())
    offending = marked[features].any(1)

    chains, tags = [], []
    for words, is_toxic in zip(documents, label, strict=True):
        whole = np.append(words, np.full(-words.size % CHAIN, blank, np.int32)).reshape(-1, CHAIN)
        tag = offending[whole] * is_toxic
        taken = tag.any(1) | (rng.random(len(whole)) < 0.1)
        chains.append(whole[taken])
        tags.append(tag[taken])
    chain, tag = np.concatenate(chains), np.concatenate(tags)
    if len(chain):
        order = rng.permutation(len(chain))[:most_chains]
        chain, tag = chain[order], tag[order]
        model.weights[0] = -3.0
        pace = np.full(BUCKETS, 1e-3)
        for _ in range(6):
            for batch in np.array_split(rng.permutation(len(chain)), max(min(12, len(chain)), len(chain) // 128)):
                used = features[chain[batch]]
                emission = model.weights[used].sum(-1)
                odds, _ = _marginals(emission, model.links)
                shares = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
                error = shares - tag[batch]
                slope = np.bincount(used.ravel(), np.repeat(error.ravel(), FEATURES), BUCKETS) / len(batch)
                slope += 1e-4 * model.weights * (slope != 0)
                pace += slope**2
                model.weights -= (0.3 * slope / np.sqrt(pace)).astype(np.float32)
                tagged = tag[batch].astype(int)
                was = np.bincount((tagged[:, :-1] * 2 + tagged[:, 1:]).ravel(), minlength=4).reshape(2, 2)
                model.links -= 0.02 * (pair_shares(emission, model.links).sum((0, 1)) - was) / len(batch)
    highest = np.array([chain_odds(model.weights[features[d]].sum(1), model.links).max(initial=-30.0) for d in documents])
    for _ in range(2000):  # logistic calibration; the weights of both labels are balanced
        error = (model.score(highest) - label) * np.where(label > 0, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
        model.slope -= 0.02 * float((error * highest).mean())
        model.shift -= 0.1 * float(error.mean())
    return model


def learn_toxicity(labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic", rows: int = 6000, id_col: str = "doc_id") -> ToxicityModel:
    """Fit a model on about ``rows`` of the labelled rows; null texts and labels teach nothing. The id only helps to choose rows."""
    known = labelled.where(F.col(text_col).isNotNull() & F.col(toxic_col).isNotNull())
    sample = about(known, rows, F.col(text_col), F.col(id_col)).select(text_col, F.col(toxic_col).cast("int").alias("toxic")).toPandas()
    return fit_toxicity_model(sample[text_col].tolist(), sample["toxic"].tolist())


def _scored(texts: pa.Array, words: WordRecords, model: ToxicityModel) -> tuple[np.ndarray, list[np.ndarray]]:
    """Document scores and, per document, the log-odds of each of its words."""
    found = [np.frombuffer(words.join((t.as_py() or "").split()), "<f4") for t in texts]
    sizes = np.array([f.size for f in found], np.int64)
    # Whole chains per document, so that no chain crosses into the next one.
    rows = -(-sizes // CHAIN)
    padded = np.zeros((int(rows.sum()), CHAIN))
    flat, first = padded.reshape(-1), (np.cumsum(rows) - rows) * CHAIN
    for at, emission in zip(first, found, strict=True):
        flat[at : at + emission.size] = emission
    odds = _marginals(padded, model.links)[0].ravel()
    each = [odds[at : at + n] for at, n in zip(first, sizes, strict=True)]
    return model.score(np.array([e.max(initial=-30.0) for e in each])), each


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score, spans)`` per row of ``docs``, from whole texts.

    ``spans`` are the offending words, as character offsets ``start`` and ``end`` with the word's
    probability. Null and empty texts score as texts without an offence do, and have no spans.
    Repeated rows are repeated; other columns play no part.
    """
    ship_code(docs.sparkSession)
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        words = WordRecords(model.word_record, 500_000)
        for batch in in_parts(batches):
            scores, each = _scored(batch.column(1), words, model)
            spans = []
            for text, odds in zip(batch.column(1), each, strict=True):
                toxic = set(np.flatnonzero(odds > np.log(SPAN_PROBABILITY / (1 - SPAN_PROBABILITY))).tolist())
                places = enumerate(_TOKEN.finditer(text.as_py())) if toxic else ()
                spans.append([(m.start(), m.end(), float(1 / (1 + np.exp(-odds[k])))) for k, m in places if k in toxic])
            yield pa.record_batch([batch.column(0), pa.array(scores), pa.array(spans, pa.list_(span))], ["id", "score", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kinds = "id long, score double, spans array<struct<start:int,end:int,probability:double>>"
    return rows.mapInArrow(score, kinds).withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns as they were."""
    ship_code(docs.sparkSession)
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        words = WordRecords(model.word_record, 500_000)
        for batch in in_parts(batches):
            yield batch.filter(pa.array(_scored(batch.column(place), words, model)[0] < threshold))

    return docs.mapInArrow(keep, docs.schema)
