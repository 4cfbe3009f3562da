"""Toxicity scores by a convolutional text classifier, trained in numpy.

Each word is hashed into two embedding tables, so that only words that collide in both are
confused. Filters of one, two and three words run over the whole text, each keeps its highest
answer, and a logistic layer turns those into a logit. Words that few training texts have get
no embedding, so the model can't learn single texts by heart.

How high the logit must be differs by language: for each language a threshold is chosen on all
labelled rows that the training didn't see, counted by language and step of the logit. The
language is predicted from the text. Scores are centred on the threshold, so 0.5 always divides
the classes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.langid import LanguageModel
from marketlake.llm.letters import letter_codes, word_hashes
from marketlake.llm.tables import sample_place, stored

BUCKETS = 1 << 16
HALF = 4
WIDTHS = (1, 2, 3)
FILTERS = 6
LEAST_TEXTS = 4
STEPS = 50


def buckets(codes: np.ndarray) -> np.ndarray:
    """(2, words): the row of each word of a text, given as letter codes, in the two embedding tables."""
    hashed = word_hashes(codes)
    return np.stack([hashed & np.uint64(BUCKETS - 1), (hashed >> np.uint64(20)) & np.uint64(BUCKETS - 1)]).astype(np.int64)


@dataclass
class ToxicityModel:
    """Embedding tables (2, buckets, HALF), filters by width and the output layer; `known` marks the buckets of words that enough texts have."""

    tables: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float
    known: np.ndarray

    def known_places(self, words: np.ndarray) -> np.ndarray:
        """Where in a text the words stand that both tables know."""
        return np.flatnonzero(self.known[0][words[0]] & self.known[1][words[1]])

    def embed(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """(words, 2 * HALF); all zeros but at the places `at`, those of known words."""
        vectors = np.zeros((words.shape[1], 2 * HALF), np.float32)
        vectors[at, :HALF] = self.tables[0][words[0][at]]
        vectors[at, HALF:] = self.tables[1][words[1][at]]
        return vectors

    def pooled(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest answer, at least 0, and where it was; -1 for none."""
        tops, places = [], []
        for width, weights in zip(WIDTHS, self.filters, strict=True):
            n = len(vectors) - width + 1
            if n < 1:
                tops.append(np.zeros(FILTERS))
                places.append(np.full(FILTERS, -1))
                continue
            answers = sum(vectors[i:i + n] @ weights[i] for i in range(width))
            at = np.ascontiguousarray(answers.T).argmax(1)  # far quicker along rows
            top = answers[at, np.arange(FILTERS)]
            tops.append(np.maximum(top, 0))
            places.append(np.where(top > 0, at, -1))
        return np.concatenate(tops), np.concatenate(places)

    def logit(self, codes: np.ndarray) -> float:
        """The raw answer for a whole text; a text without words gets the bias."""
        words = buckets(codes)
        return float(self.pooled(self.embed(words, self.known_places(words)))[0] @ self.output + self.bias)


def _fresh_model(words: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
    """A model whose first embedding column is each bucket's log-odds of toxicity and the rest small noise."""
    noise = np.random.default_rng(11)
    tables, known = np.zeros((2, BUCKETS, HALF), np.float32), np.zeros((2, BUCKETS), bool)
    for half in (0, 1):
        counts = np.zeros((2, BUCKETS))
        for row, label in zip(words, labels, strict=True):
            counts[label, np.unique(row[half])] += 1
        known[half] = counts.sum(0) >= LEAST_TEXTS
        rates = (counts + 0.5) / (np.bincount(labels, minlength=2)[:, None] + 1)
        tables[half] = noise.normal(0, 0.05, (BUCKETS, HALF))
        tables[half][:, 0] = np.log(rates[1] / rates[0]) / 4
    filters = [noise.normal(0, 0.2, (w, 2 * HALF, FILTERS)).astype(np.float32) for w in WIDTHS]
    for weights in filters:
        weights[:, [0, HALF]] = np.abs(weights[:, [0, HALF]]) + 0.3 / len(weights)
    return ToxicityModel(tables, filters, np.full(FILTERS * len(WIDTHS), 0.2), -2.0, known)


def train_network(words: list[np.ndarray], labels: np.ndarray, epochs: int = 6, rate: float = 0.03) -> ToxicityModel:
    """Gradient descent over single texts; only the words that filters picked are changed. Both classes weigh the same."""
    model = _fresh_model(words, labels)
    shares = np.bincount(labels, minlength=2) / len(labels)
    known = [model.known_places(w).astype(np.int32) for w in words]
    shuffle = np.random.default_rng(13)
    for epoch in range(epochs):
        for i in shuffle.permutation(len(words)):
            vectors = model.embed(words[i], known[i])
            tops, places = model.pooled(vectors)
            chance = 1 / (1 + np.exp(-np.clip(tops @ model.output + model.bias, -30, 30)))
            error = (chance - labels[i]) * min(5.0, 0.5 / max(shares[labels[i]], 1e-3)) * rate / (1 + epoch)
            back = error * model.output
            model.output -= error * tops
            model.bias -= error
            for width, weights in enumerate(model.filters):
                first = width * FILTERS
                used = np.flatnonzero(places[first:first + FILTERS] >= 0)
                if not len(used):
                    continue
                at = places[first + used][:, None] + np.arange(WIDTHS[width])
                step = back[first + used][:, None, None]
                change = step * weights[:, :, used].transpose(2, 0, 1)
                weights[:, :, used] -= (step * vectors[at]).transpose(1, 2, 0)
                rows = words[i][:, at]
                both = model.known[0][rows[0]] & model.known[1][rows[1]]
                np.subtract.at(model.tables[0], rows[0][both], change[both][:, :HALF])
                np.subtract.at(model.tables[1], rows[1][both], change[both][:, HALF:])
    return model


def best_threshold(grades: pd.DataFrame) -> float:
    """The cut with the highest F1, midway between neighbouring levels; 0 if only one class is there."""
    if grades["toxic"].sum() in (0, grades["texts"].sum()):
        return 0.0
    ranked = grades.groupby("level")[["texts", "toxic"]].sum().sort_index(ascending=False)
    upto = ranked.cumsum()
    cut = int((2 * upto["toxic"] / (upto["texts"] + ranked["toxic"].sum())).to_numpy().argmax())
    levels = [*ranked.index, ranked.index[-1] - 1]
    return float((levels[cut] + levels[cut + 1]) / 2 / STEPS)


def training_rows(labels: DataFrame, rows: int) -> DataFrame:
    """Up to about `rows` of the labelled ids (doc_id, toxic), at most three quarters of each class, with all of them used if a class is rare.

    The rows left are for the thresholds.
    """
    sizes = dict(labels.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect())
    room = {True: rows // 4, False: rows - rows // 4}
    share = {toxic: min(0.75, room[toxic] / max(1, n)) for toxic, n in sizes.items()}
    return labels.where(sample_place("doc_id") < F.when(F.col("toxic") > 0, share.get(True, 0.0)).otherwise(share.get(False, 0.0)))


def train(documents: DataFrame, learned: DataFrame) -> ToxicityModel | None:
    """A model from the texts of `documents` (doc_id, text) whose id is in `learned` (doc_id, toxic); None if one class is missing.

    `learned` is a bounded sample, so it is sent to the texts, and only word numbers come back.
    """

    @F.arrow_udf("binary")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([buckets(letter_codes(t.as_py() or "")).astype(np.uint16).tobytes() for t in texts], pa.binary())

    sample = documents.select("doc_id", "text").join(F.broadcast(learned), "doc_id").select("toxic", words("text").alias("words")).toPandas()
    labels = (sample["toxic"].to_numpy() > 0).astype(int)
    if len(np.unique(labels)) < 2:
        return None
    return train_network([np.frombuffer(w, np.uint16).reshape(2, -1).astype(np.int64) for w in sample["words"]], labels)


def answers(documents: DataFrame, model: ToxicityModel | None, languages: LanguageModel) -> DataFrame:
    """(doc_id, lang, logit) for every whole text: the predicted language and the network's raw answer, null without a model."""
    sent = documents.sparkSession.sparkContext.broadcast((model, languages))

    @F.arrow_udf("struct<lang:string,logit:double>")
    def answer(texts: pa.Array) -> pa.Array:
        toxic, spoken = sent.value
        codes = [letter_codes(t.as_py() or "") for t in texts]
        logits = [toxic.logit(x) if toxic else None for x in codes]
        return pa.StructArray.from_arrays([pa.array([spoken.predict(x)[0] for x in codes], pa.string()), pa.array(logits, pa.float64())], ["lang", "logit"])

    return documents.select("doc_id", answer("text").alias("found")).select("doc_id", "found.*")


def thresholds(answered: DataFrame, labels: DataFrame, least_toxic: int = 20) -> tuple[dict[str, float], float]:
    """Thresholds by language, and the one for all others, from the labelled rows (doc_id, toxic) that the training didn't see.

    A language gets one of its own if at least `least_toxic` toxic rows of those are in it.
    """
    level = F.round(F.col("logit") * STEPS).cast("long").alias("level")
    grades = answered.where("logit is not null").join(labels.select("doc_id", (F.col("toxic") > 0).cast("long").alias("toxic")), "doc_id")
    grades = grades.groupBy("lang", level).agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).toPandas()
    own = {lang: best_threshold(rows) for lang, rows in grades.groupby("lang") if rows["toxic"].sum() >= least_toxic}
    return own, best_threshold(grades)


def toxicity_scores(documents: DataFrame, labels: DataFrame, languages: LanguageModel, sample_rows: int = 12_000) -> DataFrame:
    """(doc_id, score) for each row of `documents` (doc_id, text), learned from `labels` (doc_id, toxic).

    Scores lie between 0 and 1, and 0.5 is the threshold of the text's predicted language. About
    `sample_rows` labelled rows train the network, at most a quarter of them toxic; all others set
    the thresholds. Each text is read by the network once. Null and empty texts get the score of a
    text without words. Without labels of both classes all scores are 0.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    learned = stored(training_rows(labels, sample_rows))
    answered = stored(answers(documents, train(documents, learned), languages))
    own, usual = thresholds(answered, labels.join(learned, "doc_id", "left_anti"))
    threshold = F.lit(usual)
    for lang, value in own.items():
        threshold = F.when(F.col("lang") == lang, value).otherwise(threshold)
    return answered.select("doc_id", F.coalesce(1 / (1 + F.exp(threshold - F.col("logit"))), F.lit(0.0)).alias("score"))
