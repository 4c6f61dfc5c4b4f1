"""Language identification: sparse multinomial logistic regression on character n-grams.

Features are hashed character pairs and triples, weighted by TF-IDF and scaled
to unit length.  Document frequencies cover every training text.  The weights
are learned by follow-the-regularised-leader with an elastic-net penalty, which
leaves most of them zero, and the class scores are divided by a temperature
fitted on rows kept out of the learning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.flat import slices
from eventlens.session import ship_package

BITS = 18
# Texts whose features are worked out at once while learning.
LEARN_ROWS = 500
# Key of n-grams that would run from one text into the next.  A slice has too
# few rows to reach it.
OUTSIDE = np.uint32(2**32 - 1)
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``weights`` has a row per hashed n-gram and a column per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


@cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def gram_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, n-gram, count) of all texts, ordered by row, and which rows hold a letter.

    Case is ignored, and each run of other characters counts as one blank.
    """
    bodies = [f" {t.lower()} " if t else " " for t in texts]
    codes = np.frombuffer("".join(bodies).encode("utf-32-le", "replace"), np.uint32)
    row = np.repeat(np.arange(len(bodies), dtype=np.uint32), np.fromiter(map(len, bodies), np.int64, len(bodies)))
    letter = letters()[codes]
    keep = letter.copy()
    keep[0] = True
    keep[1:] |= letter[:-1] | (row[1:] != row[:-1])
    codes, row = np.where(letter, codes, np.uint32(32))[keep], row[keep]
    last = np.searchsorted(row, np.arange(1, len(bodies) + 1)) - 1
    has_letter = np.bincount(row[codes != 32], minlength=len(bodies)) > 0
    row <<= np.uint32(BITS)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    keys = []
    for n, value in ((2, pairs), (3, triples)):
        value = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        key = row[:len(value)] | (value >> np.uint32(32 - BITS))
        for i in range(n - 1):
            at = last - i
            key[at[(at >= 0) & (at < len(key))]] = OUTSIDE
        keys.append(key)
    keys = np.sort(np.concatenate(keys))
    keys = keys[:np.searchsorted(keys, OUTSIDE)]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> np.uint32(BITS)).astype(np.int64), (keys & np.uint32(2**BITS - 1)).astype(np.int64), count, has_letter


def features(texts: list[str | None], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, n-gram, TF-IDF value) with unit length per row, and which rows hold a letter."""
    row, gram, count, has_letter = gram_counts(texts)
    value = (1 + np.log(count)) * idf[gram]
    length = np.sqrt(np.bincount(row, value * value, len(texts)))
    return row, gram, value / length[row], has_letter


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(2**BITS, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            found += np.bincount(gram_counts(part.column("text").to_pylist())[1], minlength=2**BITS)
    grams = np.flatnonzero(found)
    yield pa.record_batch({"gram": grams, "df": found[grams]})


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def learn(texts: list[str], classes: np.ndarray, n_classes: int, idf: np.ndarray, *, alpha: float = 0.5,
          beta: float = 1.0, l1: float = 0.05, l2: float = 0.5, epochs: int = 3) -> tuple[np.ndarray, float]:
    """Weights and temperature from labelled texts; every fifth text only fits the temperature."""
    parts = []
    for at in range(0, len(texts), LEARN_ROWS):
        row, gram, value, _ = features(texts[at:at + LEARN_ROWS], idf)
        parts.append(((row + at).astype(np.int32), gram.astype(np.int32), value.astype(np.float32)))
    row, gram, value = map(np.concatenate, zip(*parts))
    del parts
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    z, n = np.zeros((len(idf), n_classes)), np.zeros((len(idf), n_classes))

    def current(at: np.ndarray) -> np.ndarray:
        lead, seen = z[at], n[at]
        shrunk = np.sign(lead) * np.maximum(np.abs(lead) - l1, 0)
        return -shrunk / ((beta + np.sqrt(seen)) / alpha + l2)

    order = np.random.default_rng(1)
    learning = np.flatnonzero(np.arange(len(texts)) % 5 != 4)
    for _ in range(epochs):
        for i in order.permutation(learning):
            at, x = gram[bounds[i]:bounds[i + 1]], value[bounds[i]:bounds[i + 1], None]
            w = current(at)
            error = softmax((x * w).sum(axis=0))
            error[classes[i]] -= 1
            gradient = x * error
            seen = n[at]
            total = seen + gradient**2
            z[at] += gradient - (np.sqrt(total) - np.sqrt(seen)) / alpha * w
            n[at] = total
    weights = current(np.arange(len(idf)))
    held = np.flatnonzero(np.arange(len(texts)) % 5 == 4)
    if not len(held):
        return weights, 1.0
    scores = class_scores(row, gram, value, weights, len(texts))[held]
    temperatures = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(held)), classes[held]] + 1e-12).mean() for t in temperatures]
    return weights, float(temperatures[int(np.argmin(loss))])


def class_scores(row: np.ndarray, gram: np.ndarray, value: np.ndarray, weights: np.ndarray, rows: int) -> np.ndarray:
    """Linear score of each row for each class."""
    return np.stack([np.bincount(row, value * weights[gram, k], rows) for k in range(weights.shape[1])], axis=1)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  sample_per_language: int = 2000) -> LanguageModel:
    """Fit a model on the rows with a text and a language.

    Document frequencies come from every row.  The weights are learned in one
    task from about ``sample_per_language`` different texts of each language,
    chosen by a hash of the text, so that the task's input stays bounded and
    copies count once.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = (rows.groupBy("lang", F.xxhash64("text").alias("hash")).agg(F.count("*").alias("n"))
              .groupBy("lang").agg(F.sum("n").alias("n"), F.count("*").alias("different")).collect())
    n_rows = sum(r["n"] for r in counts)
    different = {r["lang"]: r["different"] for r in counts}
    languages = sorted(different)
    idf = np.zeros(2**BITS)
    if not languages:
        return LanguageModel([], idf, np.zeros((2**BITS, 0)), 1.0)
    found = (rows.select("text").mapInArrow(_document_frequencies, "gram long, df long")
             .groupBy("gram").agg(F.sum("df").alias("df")).toPandas())
    idf[:] = np.log(1 + n_rows)
    idf[found["gram"]] = np.log((1 + n_rows) / (1 + found["df"])) + 1e-3

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            labels += batch.column("lang").to_pylist()
        order = sorted(range(len(texts)), key=lambda i: (texts[i], labels[i]))
        order = [order[i] for i in np.random.default_rng(0).permutation(len(order))]
        classes = np.searchsorted(languages, [labels[i] for i in order])
        weights, temperature = learn([texts[i] for i in order], classes, len(languages), idf)
        used = np.flatnonzero(weights)
        yield pa.record_batch({"at": [used.astype(np.int64).tobytes()],
                               "weight": [weights.ravel()[used].tobytes()], "temperature": [temperature]})

    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_per_language / different[k]))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()
    learned = (sample.repartition(1).mapInArrow(train, "at binary, weight binary, temperature double")).first()
    weights = np.zeros(2**BITS * len(languages))
    if learned is None:
        return LanguageModel(languages, idf, weights.reshape(2**BITS, -1), 1.0)
    weights[np.frombuffer(learned["at"], np.int64)] = np.frombuffer(learned["weight"])
    return LanguageModel(languages, idf, weights.reshape(2**BITS, -1), learned["temperature"])


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` with lang_pred and score, the calibrated probability of that language.

    Whole texts are read.  A null text, or one without a letter, is ``und``
    with score 1.  A model that saw no labelled row answers ``und`` with score 0.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, source):
                best, score = np.full(part.num_rows, len(names) - 1), np.zeros(part.num_rows)
                row, gram, value, has_letter = features(part.column(source).to_pylist(), model.idf)
                if model.languages:
                    chances = softmax(class_scores(row, gram, value, model.weights, part.num_rows) / model.temperature)
                    best = np.where(has_letter, chances.argmax(axis=1), best)
                    score = np.where(has_letter, chances.max(axis=1), 1.0)
                columns = [part.column(i) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(names[best], pa.string()), pa.array(score)],
                                                 names=[*keep, "lang_pred", "score"])

    source = text if text in keep else "_text"
    chosen = docs.select(*keep, *[F.col(text).alias("_text")][:text not in keep])
    schema = chosen.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return chosen.mapInArrow(predict, schema)


def in_test_fold(key: Column) -> Column:
    """A fixed fifth of all keys, by the CRC of their text, held out of every fit."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the test fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_languages(docs.where(~in_test_fold(F.col("doc_id"))))
    found = predict_languages(docs, model)
    return found.select("doc_id", in_test_fold(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
