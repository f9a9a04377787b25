"""A supervised text classifier on hashed subwords.

Words, their character n-grams and pairs of neighbouring words have learned vectors,
found by hash. A document is the mean of its vectors, and a softmax layer on it gives the
label. Vectors and layer are trained together by stochastic gradient descent in numpy.
Since the mean is linear, a trained model folds into one weight a hash bucket, and
scoring looks at each distinct word once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatewise.llm.textbytes import WordHasher, mix
from rebatewise.llm.vocabulary import WordValues, total_by_text

BUCKETS = 1 << 18
GRAMS = (3, 4, 5)
TEXTS = 256


def subwords(words: list[str], hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, word, hash): the buckets of all words and n-grams with the number of their
    word, and a hash per word. N-grams are of bytes and may hold an edge space."""
    data = np.frombuffer((" " + " ".join(words) + " ").encode(), np.uint8)
    edge = np.flatnonzero(data == 32)
    key, _ = hasher.words(data, np.array([0, len(data)]))
    buckets, owner = [key], [np.arange(len(words))]
    spaces = np.cumsum(data == 32)
    place = spaces - 1
    for n in GRAMS:
        runs = np.full(max(0, len(data) - n + 1), n, np.uint64)
        for k in range(n):
            runs = runs * np.uint64(0x100000001B3) + data[k:k + len(runs)]
        inner = spaces[n - 2:n - 2 + len(runs)] - spaces[:len(runs)]
        ok = np.flatnonzero((inner == 0) & (np.arange(len(runs)) < edge[-1]))
        buckets.append(mix(runs[ok]))
        owner.append(place[ok])
    return np.concatenate(buckets) % np.uint64(BUCKETS), np.concatenate(owner), key


def pairs(key: np.ndarray, counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text) of neighbouring words; all pairs of one word with itself share a bucket."""
    text = np.repeat(np.arange(len(counts)), counts)
    both = text[1:] == text[:-1]
    left, right = key[:-1][both], key[1:][both]
    joint = mix(left * np.uint64(3) + right)
    joint[left == right] = 1
    return joint % np.uint64(BUCKETS), text[1:][both]


@dataclass
class Model:
    """Weight of label 1 against label 0 by bucket, and the bias."""

    weights: np.ndarray
    bias: float


def train(docs: DataFrame, label_col: str, text_col: str = "text", rows: int = 6000,
          dim: int = 8, epochs: int = 6, rate: float = 0.5, hash_col: str | None = None) -> Model:
    """Learns from labelled texts (label 0 or 1).

    The bound: about `rows` distinct texts, chosen by their hash and used whole; copies count once.
    Rows without text or label are passed over. Where texts had to be joined to their labels,
    `hash_col` names a column with their xxhash64 from before the join, so that only those chosen
    are shuffled.
    """
    labelled = docs.filter(F.col(label_col).isNotNull() & (F.length(text_col) > 0))
    hashed = F.col(hash_col) if hash_col else F.xxhash64(text_col)
    share = min(1.0, rows / max(1, labelled.select(hashed).distinct().count()))
    picked = labelled.filter(F.pmod(hashed, F.lit(1 << 30)) < share * (1 << 30)) \
        .select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("y")) \
        .distinct().collect()
    picked.sort()
    rng, hasher = np.random.default_rng(5), WordHasher(lower=False)
    cases = []
    for r in picked:
        words = r["text"].split()
        if not words:
            continue
        own, _, key = subwords(words, hasher)
        found, times = np.unique(np.concatenate([own, pairs(key, [len(words)])[0]]), return_counts=True)
        cases.append((found.astype(np.int64), (times / times.sum()).astype(np.float32), r["y"]))
    vectors = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    layer, bias = rng.normal(0, 0.1, (2, dim)).astype(np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(len(cases)):
            found, share_of, y = cases[k]
            mean = share_of @ vectors[found]
            logits = layer @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[y] -= 1
            back = error @ layer
            layer -= step * np.outer(error, mean)
            bias -= step * error
            # Rare buckets carry little of the mean; a larger step lets them learn.
            vectors[found] -= 20 * step * np.outer(share_of, back)
    return Model((vectors @ (layer[1] - layer[0])).astype(np.float64), float(bias[1] - bias[0]))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id and score, the probability of label 1.

    Only the text counts. A text without words, NULL too, gets the score of the bias.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = sent.value.weights, sent.value.bias
        hasher = WordHasher(lower=False)

        def values(words: list[str]) -> np.ndarray:
            """Summed weight, number of buckets, and the word's hash as a float's bits."""
            bucket, word, key = subwords(words, hasher)
            n = len(words)
            return np.stack([np.bincount(word, weights[bucket], n), np.bincount(word, minlength=n),
                             key.view(np.float64)], axis=1)

        known = WordValues(values)
        for batch in batches:
            for i in range(0, len(batch), TEXTS):
                texts = [(t or "").split() for t in batch.column(1)[i:i + TEXTS].to_pylist()]
                counts = list(map(len, texts))
                own = known.of([w for t in texts for w in t]).reshape(-1, 3 if sum(counts) else 1)
                total = np.zeros((len(texts), 2))
                if sum(counts):
                    total = total_by_text(own[:, :2], counts)
                    bucket, text = pairs(np.ascontiguousarray(own[:, 2]).view(np.uint64), counts)
                    total[:, 0] += np.bincount(text, weights[bucket], len(texts))
                    total[:, 1] += np.bincount(text, minlength=len(texts))
                logit = total[:, 0] / np.maximum(total[:, 1], 1) + bias
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:i + TEXTS], pa.array(1 / (1 + np.exp(-logit)))], ["id", "score"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(predict, f"id {dict(docs.dtypes)[id_col]}, score double") \
        .withColumnRenamed("id", id_col)
