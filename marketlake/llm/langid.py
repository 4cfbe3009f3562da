"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed 1- to 3-grams of the whole text, weighted by TF-IDF and scaled to unit
length. Document frequencies and the list of languages come from all labelled documents. The
weights are trained on a bounded sample of them, in which rare languages have more than their
share, with follow-the-regularised-leader steps and elastic-net penalties, which leave most
weights at exactly zero. A temperature, fitted on sample rows that the
training didn't see, makes the scores match how often they are right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.letters import gram_counts, letter_codes
from marketlake.llm.tables import sample_place

BUCKETS = 1 << 15
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Weights per language and bucket, inverse document frequencies, and the temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """(bucket, value) of a text given as letter codes, or None if it has no letter."""
        if not len(codes):
            return None
        seen, counts = gram_counts(codes, BUCKETS)
        values = counts * self.idf[seen]
        return seen, values / (np.sqrt(values @ values) or 1.0)

    def predict(self, codes: np.ndarray) -> tuple[str, float]:
        """The likeliest language of a text's letter codes and its probability; `und` and 0 without letters."""
        found = self.features(codes)
        if found is None or not self.languages:
            return UNKNOWN, 0.0
        scores = softmax((self.weights[:, found[0]] @ found[1] + self.bias) / self.temperature)
        best = int(scores.argmax())
        return self.languages[best], float(scores[best])


def softmax(x: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 4,
               rate: float = 1.0, l1: float = 0.02, l2: float = 0.001) -> tuple[np.ndarray, np.ndarray]:
    """(weights, bias) by follow-the-regularised-leader with per-coordinate rates; bucket `BUCKETS` is the bias."""
    z, n = np.zeros((classes, BUCKETS + 1)), np.zeros((classes, BUCKETS + 1))

    def weights(at) -> np.ndarray:
        strong = np.sign(z[:, at]) * np.maximum(np.abs(z[:, at]) - l1, 0)
        return -strong / ((1.0 + np.sqrt(n[:, at])) / rate + l2)

    shuffle = np.random.default_rng(7)
    for _ in range(epochs):
        for i in shuffle.permutation(len(rows)):
            at, values = np.append(rows[i][0], BUCKETS), np.append(rows[i][1], 0.1)
            w = weights(at)
            error = softmax(w @ values)
            error[labels[i]] -= 1
            step = error[:, None] * values
            squares = n[:, at]
            grown = squares + step * step
            z[:, at] += step - (np.sqrt(grown) - np.sqrt(squares)) / rate * w
            n[:, at] = grown
    w = weights(slice(None))
    return w[:, :-1], w[:, -1] * 0.1


def document_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each bucket occurs, and how many have letters: counted in the tasks, then summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                codes = letter_codes(text.as_py() or "")
                if len(codes):
                    total[gram_counts(codes, BUCKETS)[0]] += 1
                    total[BUCKETS] += 1
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "documents"])

    found = np.zeros(BUCKETS + 1, np.int64)
    for row in documents.select("text").mapInArrow(count, "bucket long, documents long").groupBy("bucket").agg(F.sum("documents")).collect():
        found[row[0]] = row[1]
    return found[:BUCKETS], int(found[BUCKETS])


def sample_by_language(labelled: DataFrame, rows: int, least_rows: int) -> DataFrame:
    """About `rows` rows of `labelled` (doc_id, text, lang), and of each language at least about `least_rows` or all it has."""
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n")).toPandas()
    shares = np.maximum(rows / max(1, sizes["n"].sum()), least_rows / sizes["n"])
    if not len(sizes):
        return labelled
    share = F.create_map(*[F.lit(x) for pair in zip(sizes["lang"], shares.tolist(), strict=True) for x in pair])[F.col("lang")]
    return labelled.where(sample_place("doc_id") < share)


def train(documents: DataFrame, sample_rows: int = 6000, least_rows: int = 200) -> LanguageModel:
    """A model from the texts and languages of `documents` (doc_id, text, lang); rows without a language are left out.

    All rows count towards the document frequencies; about `sample_rows` train the weights, and
    more if some languages would have fewer than `least_rows` among them.
    Without any labelled text the model answers `und` throughout.
    """
    labelled = documents.where("lang is not null").select("doc_id", "text", "lang")
    frequencies, n = document_frequencies(labelled)
    idf = np.log((1 + n) / (1 + frequencies)) + 1
    sample = sample_by_language(labelled, sample_rows, least_rows).toPandas()
    languages = sorted(sample["lang"].unique())
    model = LanguageModel(languages, idf, np.zeros((len(languages), BUCKETS)), np.zeros(len(languages)))
    pairs = [(f, languages.index(lang)) for text, lang in zip(sample["text"], sample["lang"], strict=True) if (f := model.features(letter_codes(text or "")))]
    if not pairs:
        return LanguageModel([], idf, model.weights, model.bias)
    labels = np.array([y for _, y in pairs])
    aside = pd.Series(labels).groupby(labels).cumcount().to_numpy() % 5 == 4  # every fifth of each language
    model.weights, model.bias = train_ftrl([f for (f, _), a in zip(pairs, aside, strict=True) if not a], labels[~aside], len(languages))
    model.temperature = fit_temperature(model, [f for (f, _), a in zip(pairs, aside, strict=True) if a], labels[aside])
    model.weights = model.weights.astype(np.float32)
    return model


def fit_temperature(model: LanguageModel, rows: list, labels: np.ndarray) -> float:
    """The temperature at which unseen rows' own languages are likeliest; 1 without such rows."""
    if not rows:
        return 1.0
    scores = np.array([model.weights[:, at] @ values + model.bias for at, values in rows])
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 5, 60), key=loss))


def predictor(frame: DataFrame, model: LanguageModel):
    """Column function: struct of `lang` and `score` for each whole text. The model is sent once per executor."""
    sent = frame.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [sent.value.predict(letter_codes(t.as_py() or "")) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], ["lang", "score"])

    return predict


def fold(key: Column, folds: int) -> Column:
    """CRC-32 of the key as text, modulo `folds`: a fixed split that doesn't depend on the row's content."""
    return F.crc32(key.cast("string").cast("binary")) % folds
