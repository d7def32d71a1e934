"""Document quality from supervised subword embeddings.

Words and their character n-grams are hashed to learned vectors.  A document is the average
of its vectors, and a softmax layer turns that into class probabilities.  Vectors and output
weights are trained together by stochastic gradient descent on a bounded sample of labelled
documents.  With two classes, all that scoring needs of a vector is one number, its share in
the difference of the two outputs, so executors get that and not the vectors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.session import ship_package

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 16
LONGEST_NGRAM = 5
WORDS_AT_ONCE = 100_000
#: Buckets that stand for a word that repeats the one before it, and for a line seen before in the document.
SAME_WORD, SAME_LINE = BUCKETS, BUCKETS + 1


def subwords(words: list[bytes]) -> np.ndarray:
    """Buckets of all words and of their character n-grams (three to five, word ends included)."""
    whole = np.fromiter(map(zlib.crc32, words), dtype=np.uint32, count=len(words))
    letters = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8)
    within, gram = letters != 32, letters[:-1].astype(np.uint32) * np.uint32(0x01000193) + letters[1:]
    found = [whole >> np.uint32(32 - BUCKET_BITS), np.full(int((whole[1:] == whole[:-1]).sum()), SAME_WORD, np.uint32)]
    for n in range(3, LONGEST_NGRAM + 1):
        if len(letters) < n:
            break
        gram = gram[:-1] * np.uint32(0x01000193) + letters[n - 1 :]
        # A blank may stand at either end of an n-gram, not inside it.
        inner = within[1:-1] if n == 3 else inner[:-1] & within[n - 2 : -1]
        found.append(gram[inner] * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found)


def text_subwords(text: bytes | None) -> Iterator[np.ndarray]:
    """Buckets of a whole text in parts of bounded size; nothing for a text without words."""
    text = text or b""
    words = text.split()
    for k in range(0, len(words), WORDS_AT_ONCE):
        yield subwords(words[k : k + WORDS_AT_ONCE])
    lines = [line for line in text.split(b"\n") if line.strip()]
    yield np.full(len(lines) - len(set(lines)), SAME_LINE, np.uint32)


def document_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and the share of each among all its subwords."""
    times = np.zeros(BUCKETS + 2, dtype=np.int64)
    for ids in text_subwords(text):
        times += np.bincount(ids, minlength=len(times))
    ids = np.flatnonzero(times)
    return ids.astype(np.int32), (times[ids] / max(1, times.sum())).astype(np.float32)


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 3, rate: float = 0.5, seed: int = 7) -> np.ndarray:
    """Train on features and 0/1 labels; returns one number per bucket, and the bias at the end.

    The learning rate falls linearly to zero.  Without any document every number is zero, so
    that all scores are one half.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS + 2, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), dtype=np.float32), np.zeros(2, dtype=np.float32)
    step, steps = 0, max(1, epochs * len(documents))
    for _ in range(epochs):
        for k in rng.permutation(len(documents)):
            now = np.float32(rate * (1 - step / steps))
            step += 1
            ids, share = documents[k]
            rows = vectors[ids]
            hidden = share @ rows
            logits = output @ hidden + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[int(labels[k])] -= 1
            back = error @ output
            output -= now * np.outer(error, hidden)
            bias -= now * np.float32(0.1) * error
            # A share is far below one, so steps of vectors are scaled to the document's largest.
            if len(ids):
                vectors[ids] = rows - now * np.outer(share / share.max(), back)
    return np.append(vectors @ (output[1] - output[0]), bias[1] - bias[0]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Probability of label 1 for a text column; texts without words get the trained base rate."""
        weights, bias = self.weights[:-1], float(self.weights[-1])

        def logit(text: bytes | None) -> float:
            total, count = 0.0, 0
            for ids in text_subwords(text):
                total += float(weights[ids].sum(dtype=np.float64))
                count += len(ids)
            return total / max(count, 1) + bias

        @F.pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            logits = np.array([logit(t) for t in texts], dtype=np.float64)
            return pd.Series(1 / (1 + np.exp(-np.clip(logits, -500, 500))))

        return of(text.cast("binary"))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_documents: int = 4000) -> QualityModel:
    """Fit on the labelled documents, or on about ``max_documents`` of them drawn by a hash of the id.

    ``labels`` has the id and a 0/1 label; rows with a null in either are passed over, and of
    rows with one id the lowest label counts.  Features are made where the texts lie; one task
    then gets those of the sample, which is bounded, and returns a model of one megabyte.
    """
    ship_package(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    share = min(1.0, max_documents / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)) + (share == 1.0)).groupBy("id").agg(F.min("label").alias("label"))
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))
    sample = texts.join(F.broadcast(drawn), F.col("doc") == F.col("id")).select(F.xxhash64("id").alias("order"), "label", "text")

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [document_features(t) for t in batch.column("text").to_pylist()]
            ids, shares = ([x[k].tobytes() for x in made] for k in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("order"), batch.column("label"), pa.array(ids, pa.binary()), pa.array(shares, pa.binary())], names=["order", "label", "ids", "shares"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: (r["order"], r["ids"]))
        documents = [(np.frombuffer(r["ids"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in rows]
        weights = fit(documents, np.array([r["label"] for r in rows], dtype=np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], names=["weights"])

    features = sample.mapInArrow(featured, "order bigint, label int, ids binary, shares binary")
    blob = features.repartition(1).mapInArrow(fitted, "weights binary").first()
    return QualityModel(np.frombuffer(blob["weights"], np.float32) if blob else np.zeros(BUCKETS + 3, np.float32))
