"""A convolutional text classifier for toxic documents.

A word's vector is the sum of hashed embeddings of the word and of its first letters, so
inflected forms share what is learnt. Filters of several widths slide over the words, the
strongest response of each over the whole text is kept, and a logistic layer weighs them.
Training runs in numpy on a bounded sample; scoring runs where the texts are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from listenlab.llm.words import WordHasher

WIDTHS = (1, 2, 3)
FILTERS = 12
DIMENSIONS = 8
HEADS = (4, 5, 6)  # first bytes of a word that have embeddings of their own
BUCKET_BITS = 16  # for each kind of embedding
BLOCK_WORDS = 60_000

_PAD = (1 + len(HEADS)) << BUCKET_BITS  # a row of zeros, before and after each text
_MARGIN = max(WIDTHS) - 1  # so many of them keep every window within one text
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def word_buckets(hasher: WordHasher, text: str | None) -> np.ndarray:
    """Rows of the embedding table for each word of a text, padded at both ends. Words
    are runs of letters in lower case; NULL and empty texts are padding alone."""
    hashes = hasher((text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS), HEADS)
    rows = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) + (np.arange(1 + len(HEADS), dtype=np.int32) << BUCKET_BITS)
    return np.pad(rows, ((_MARGIN, _MARGIN), (0, 0)), constant_values=_PAD)


@dataclass
class Classifier:
    """Trained weights; ``thresholds`` holds one for each language and, under None, the
    one for all others."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: width x dimensions x filters
    weights: np.ndarray
    bias: float
    thresholds: dict[str | None, float]

    def responses(self, rows: np.ndarray) -> list[np.ndarray]:
        """Each filter's response at each word, by width."""
        words = self.embeddings[rows].sum(axis=1)
        return [sum(words[k : len(words) - width + 1 + k] @ bank[k] for k in range(width)) for width, bank in zip(WIDTHS, self.filters)]

    def score(self, texts) -> np.ndarray:
        """From 0 to 1 for each text, higher for toxic ones."""
        hasher, pooled, group, size = WordHasher(), [], [], 0
        for text in texts:
            rows = word_buckets(hasher, text)
            if len(rows) > BLOCK_WORDS:  # blocks overlap by the widest filter
                step = BLOCK_WORDS - max(WIDTHS) + 1
                parts = [self._pool([rows[i : i + BLOCK_WORDS]]) for i in range(0, len(rows) - max(WIDTHS) + 1, step)]
                pooled += [*self._pool(group), np.max(np.concatenate(parts), axis=0)]
                group, size = [], 0
                continue
            group.append(rows)
            size += len(rows)
            if size >= BLOCK_WORDS:
                pooled += [*self._pool(group)]
                group, size = [], 0
        pooled += [*self._pool(group)]
        return _logistic(np.array(pooled, np.float64).reshape(-1, len(WIDTHS) * FILTERS) @ self.weights + self.bias)

    def _pool(self, group: list[np.ndarray]) -> np.ndarray:
        """The strongest response of each filter in each text. Padding keeps the texts
        apart: no window reaches words of two of them."""
        if not group:
            return np.empty((0, len(WIDTHS) * FILTERS), np.float32)
        starts = np.cumsum([0, *map(len, group[:-1])])
        found = self.responses(np.concatenate(group))
        return np.maximum(np.concatenate([np.maximum.reduceat(r, starts, axis=0) for r in found], axis=1), 0)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: list[str | None], toxic: list[bool], langs: list[str | None], epochs: int = 8, seed: int = 7) -> Classifier:
    """A classifier from labelled texts; every fifth one only calibrates the thresholds.

    The first dimension of each embedding starts as the evidence that its bucket gives for
    toxicity, the rest at random, so that rare words count from the first pass. Without
    examples of both labels every score is 0.5."""
    draw, hasher = np.random.default_rng(seed), WordHasher()
    labels = np.array(toxic, bool)
    embeddings = draw.normal(0, 0.05, (_PAD + 1, DIMENSIONS)).astype(np.float32)
    filters = [draw.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) / w for w in WIDTHS]
    for bank in filters:
        bank[:, 0] = np.abs(bank[:, 0]) + 0.3
    model = Classifier(embeddings, filters, np.full(len(WIDTHS) * FILTERS, 0.1), 0.0, {None: 0.5})
    learn = np.arange(len(labels)) % 5 != 0
    if len({*labels[learn].tolist()}) < 2:
        model.weights[:] = 0
        return model

    rows = [word_buckets(hasher, t) for t in texts]
    seen = np.full((2, _PAD + 1), 0.5)
    for r, label, used in zip(rows, labels, learn):
        if used:
            seen[int(label), np.unique(r)] += 1
    shares = seen / np.array([[np.sum(~labels & learn) + 1], [np.sum(labels & learn) + 1]])
    embeddings[:, 0] = np.clip(np.log(shares[1] / shares[0]) / 8, -0.5, 0.5) * (seen.sum(axis=0) > 4)
    embeddings[_PAD] = 0

    # Adam for the dense weights, plain steps for the embeddings that a filter picked.
    dense = [*model.filters, model.weights, np.zeros(1)]
    moments = [(np.zeros_like(x, np.float64), np.zeros_like(x, np.float64)) for x in dense]
    balance = np.where(labels, 0.5 / labels[learn].mean(), 0.5 / (~labels[learn]).mean())
    step = 0
    for _ in range(epochs):
        order = draw.permutation(np.flatnonzero(learn))
        for chosen in np.array_split(order, max(1, len(order) // 32)):
            group = [rows[i] for i in chosen]
            joined = np.concatenate(group)
            ends = np.cumsum([len(r) for r in group])
            found = model.responses(joined)
            places = [np.array([r[b - len(g) : b - w + 1].argmax(axis=0) + b - len(g) for g, b in zip(group, ends)]) for w, r in zip(WIDTHS, found)]
            peaks = [np.take_along_axis(r, p, axis=0) for r, p in zip(found, places)]
            pooled = np.maximum(np.concatenate(peaks, axis=1), 0)
            error = (_logistic(pooled @ dense[-2] + dense[-1][0]) - labels[chosen]) * balance[chosen] / len(chosen)
            back = np.split(np.outer(error, dense[-2]) * (pooled > 0), len(WIDTHS), axis=1)
            slopes = []
            for width, bank, place, slope in zip(WIDTHS, model.filters, places, back):
                change = np.zeros_like(bank)
                for k in range(width):
                    at = joined[place + k]
                    words = embeddings[at].sum(axis=2)
                    change[k] = np.einsum("nfd,nf->df", words, slope)
                    np.subtract.at(embeddings, at, (0.5 * slope[:, :, None] * bank[k].T[None])[:, :, None].astype(np.float32))
                slopes.append(change)
            embeddings[_PAD] = 0
            step += 1
            for x, slope, (first, second) in zip(dense, [*slopes, pooled.T @ error, np.array([error.sum()])], moments):
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                x -= (0.02 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)).astype(x.dtype)
    model.bias = float(dense[-1][0])
    model.thresholds = _calibrated(model.score([t for t, used in zip(texts, learn) if not used]), labels[~learn], [x for x, used in zip(langs, learn) if not used])
    return model


def _calibrated(scores: np.ndarray, labels: np.ndarray, langs: list[str | None], least: int = 8) -> dict[str | None, float]:
    """The threshold with the best F1 for each language with ``least`` examples of either
    label, and for all together; halfway between the two scores that it parts, but 0.3 at
    least, so that few examples don't condemn clean texts."""
    def best(s: np.ndarray, y: np.ndarray) -> float:
        order = np.argsort(-s)
        hits = np.cumsum(y[order])
        at = int(np.argmax(2 * hits / (np.arange(1, len(s) + 1) + y.sum())))
        return max(0.3, float((s[order[at]] + (s[order[at + 1]] if at + 1 < len(s) else 0)) / 2))

    groups = {None: np.ones(len(langs), bool)} | {x: np.array([y == x for y in langs]) for x in {*langs} - {None}}
    return {None: 0.5} | {x: best(scores[g], labels[g]) for x, g in groups.items() if min(labels[g].sum(), (~labels[g]).sum()) >= least}


def train_on(docs: DataFrame, labels: DataFrame, most_rows: int = 2_500, most_chars: int = 20_000) -> Classifier:
    """Trains on at most ``most_rows`` texts of each label, drawn by a hash of their id
    among ``labels(doc_id, toxic)``; texts over ``most_chars`` characters are left out.

    These bounds hold for the training sample alone. Rows without a label are ignored."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    draw = F.xxhash64(F.lit("training"), "doc_id")
    sample = known.where("toxic = 1").orderBy(draw).limit(most_rows).union(known.where("toxic = 0").orderBy(draw).limit(most_rows))
    rows = (docs.select("doc_id", "text", "lang").join(F.broadcast(sample), "doc_id").where(F.coalesce(F.length("text"), F.lit(0)) <= most_chars)
            .select("doc_id", "text", "lang", "toxic").collect())
    rows.sort(key=lambda r: (r.doc_id * 0x9E3779B97F4A7C15 % (1 << 64), r.toxic, r.text or ""))
    return train([r.text for r in rows], [r.toxic == 1 for r in rows], [r.lang for r in rows])


def toxicity(model: Classifier, text: Column | str) -> Column:
    """The model's score of a column of whole texts; NULL and empty ones have one too."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return score(text)


def threshold(model: Classifier, lang: str = "lang") -> Column:
    """The score from which on a text of that language counts as toxic."""
    chosen = F.lit(model.thresholds[None])
    for name, value in model.thresholds.items():
        if name is not None:
            chosen = F.when(F.col(lang) == name, F.lit(value)).otherwise(chosen)
    return chosen


def drop_toxic(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` without the rows whose score reaches their language's threshold."""
    return docs.where(toxicity(model, "text") < threshold(model))
