"""Quality classifier: logistic regression over hashed word n-grams, trained by follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weights of the model; features are hashed to as many places.
PLACES = 1 << 18
#: Labelled documents that training uses at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Parts of the training documents that are learned side by side; their weights are averaged.
SHARDS = 4
EPOCHS = 4
#: Documents that score less are rejected.
THRESHOLD = 0.3

# Rates and penalties of the updates.
ALPHA, BETA, L1, L2 = 3.0, 1.0, 0.002, 0.01

# a-z and all bytes beyond ASCII count as letters, A-Z as capitals, digits as digits; other characters stand for themselves.
_KINDS = bytes(97 if 97 <= b <= 122 or b > 127 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256))
_CACHED_WORDS = 1 << 19
_words: dict[bytes, bytes] = {}
_PRIMES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _word_hashes(word: bytes) -> bytes:
    """Hashes of a word and of its shape: the kinds of its first and its last three characters."""
    kinds = word.translate(_KINDS)
    return xxhash.xxh64_digest(word) + xxhash.xxh64_digest(kinds[:1] + b" " + kinds[-3:])


def _places(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _PRIMES[1]) >> np.uint64(64 - PLACES.bit_length() + 1)).astype(np.int32)


def ngram_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's features, unit length; both empty for a text without words.

    Features are the words, pairs of words, and runs of one to three word
    shapes, where a word equal to the one before it has a shape of its own.
    """
    words = (text or "").encode("utf-8").split()
    if not words:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    if len(_words) > _CACHED_WORDS:
        _words.clear()
    try:
        found = b"".join(map(_words.__getitem__, words))
    except KeyError:
        _words.update((word, _word_hashes(word)) for word in set(words) if word not in _words)
        found = b"".join(map(_words.__getitem__, words))
    hashes = np.frombuffer(found, np.uint64).reshape(-1, 2)
    word, shape = hashes[:, 0], hashes[:, 1].copy()
    shape[1:][word[1:] == word[:-1]] ^= _PRIMES[0]
    pairs = shape[:-1] * _PRIMES[0] + shape[1:]
    grams = np.concatenate([word, word[:-1] * _PRIMES[2] + word[1:], shape, pairs, pairs[:-1] * _PRIMES[0] + shape[2:]])
    every = np.sort(_places(grams))
    starts = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
    values = np.log1p(np.diff(starts, append=len(every))).astype(np.float32)
    return every[starts], values / np.float32(np.sqrt(values @ values))


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights after ``epochs`` passes of FTRL-proximal updates over (places, values, label)."""
    z, n = np.zeros(PLACES), np.zeros(PLACES)

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= L1, 0, (np.sign(zi) * L1 - zi) / ((BETA + np.sqrt(ni)) / ALPHA + L2))

    for _ in range(epochs):
        for places, values, label in examples:
            zi, ni = z[places], n[places]
            w = weights(zi, ni)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
            grown = ni + gradient * gradient
            z[places] = zi + gradient - (np.sqrt(grown) - np.sqrt(ni)) / ALPHA * w
            n[places] = grown
    return weights(z, n)


def _with_bias(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text and a constant one, at place 0."""
    places, values = ngram_features(text)
    return np.append(places, np.int32(0)), np.append(values, np.float32(0.3))


def train_quality_model(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> np.ndarray:
    """Learn weights from documents with labels 0 and 1; the labelled documents are given bounded in number.

    Documents are dealt to ``SHARDS`` groups by a hash of their text; each
    group is learned in a task of its own, in the order of that hash, and the
    weights are averaged. Rows without a label are ignored, null texts count
    as empty. Without rows, all weights are 0 and every score is 0.5.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)) \
        .select(F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label")) \
        .withColumn("order", F.xxhash64("text", "label")).withColumn("shard", F.pmod("order", F.lit(SHARDS)))

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["order", "text"])
        examples = [(*_with_bias(t), y) for t, y in zip(part["text"], part["label"])]
        return pd.DataFrame({"n": [len(part)], "weights": [follow_the_leader(examples).astype(np.float32).tobytes()]})

    models = rows.groupBy("shard").applyInPandas(learn, "n long, weights binary").collect()
    total = np.zeros(PLACES)
    for n, weights in sorted(models):
        total += n * np.frombuffer(weights, np.float32)
    return (total / max(1, sum(m[0] for m in models))).astype(np.float32)


def training_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "quality", most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Text and label of about ``most`` labelled documents, or of all if there are fewer."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, label_col)
    n = known.count()
    if n > most:
        known = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < F.lit(int(most / n * (1 << 30))))
    # At most a few thousand rows more than `most`, whatever the size of the corpus.
    return docs.select(id_col, text_col).join(F.broadcast(known), id_col).select(text_col, label_col)


def quality_score(docs: DataFrame, weights: np.ndarray, text: Column) -> Column:
    """Probability that a text is of good quality: the dot product of its features and the weights, as a logistic."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        for texts in parts:
            logits = np.array([model[p] @ v for p, v in map(_with_bias, texts)], np.float64)
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -35, 35))))

    return score(text)


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col`` to every row; null and empty texts get the model's constant score. Other columns stay."""
    return docs.withColumn(score_col, quality_score(docs, weights, F.col(text_col)))
