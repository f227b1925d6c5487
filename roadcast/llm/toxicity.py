"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Nobody confirms that text is clean, so the classifiers use non-negative positive-unlabelled
learning. With the toxic share p of all text, the risk of a scorer is

    p * E_toxic[loss as toxic] + max(0, E_all[loss as clean] - p * E_toxic[loss as clean])

The bracket is the risk on clean text, which can't be below zero; where a fit pushes it
there, the step goes the other way, which stops it from learning single examples by heart.

Several classifiers are trained in parallel, each on its own sample; scores are averaged.
Features are the words of a text and their beginnings, which catch inflected forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadcast.llm.texts import map_texts

_WORDS = re.compile(r"[^\W\d_]+").findall
STEMS = (4, 5, 6)
#: Features must be in so many toxic texts of a sample, in such a share of them, and so many times likelier there.
LEAST_TEXTS, LEAST_SHARE, LEAST_RATIO = 5, 0.01, 4.0
#: At most so many classifiers, and so many texts of either kind for each.
CLASSIFIERS, TOXIC_TEXTS, ANY_TEXTS = 6, 1_500, 4_500
#: Words whose features one worker remembers.
MEMORY = 400_000


def word_features(word: str) -> list[str]:
    return [word + "$", *(word[:n] for n in STEMS if len(word) >= n)]


def features(text: str | None) -> set[str]:
    return {f for word in set(_WORDS((text or "").lower())) for f in word_features(word)}


def fit(toxic: list[str], any_text: list[str], prior: float, steps: int = 300, rate: float = 0.1,
        shrink: float = 0.005) -> dict[str, float]:
    """Weights by feature, and the bias under the empty feature. Repeated texts count once;
    every step also draws weights towards zero, by ``shrink`` at most."""
    toxic, any_text = list(dict.fromkeys(toxic)), list(dict.fromkeys(any_text))
    sides = [[features(t) for t in toxic], [features(t) for t in any_text]]
    counts = [Counter(f for text in side for f in text) for side in sides]
    names = sorted(f for f, n in counts[0].items() if n >= max(LEAST_TEXTS, LEAST_SHARE * len(toxic))
                   and n / len(toxic) >= LEAST_RATIO * counts[1][f] / max(1, len(any_text)))
    index = {f: i for i, f in enumerate(names)}
    flat, ends = [], []
    for side in sides:
        hits = [[index[f] for f in text if f in index] for text in side]
        flat.append(np.array([i for h in hits for i in h], np.int64))
        ends.append(np.repeat(np.arange(len(side)), [len(h) for h in hits]))
    weights, moments = np.zeros(len(names) + 1), np.zeros((2, len(names) + 1))
    weights[-1] = np.log(prior / (1 - prior))

    def slope(side: int, as_toxic: bool) -> tuple[float, np.ndarray]:
        """Mean logistic loss of one side with one label, and its gradient."""
        n = len(sides[side])
        if not n:
            return 0.0, np.zeros_like(weights)
        score = weights[-1] + np.bincount(ends[side], weights[flat[side]], n)
        sign = 1 if as_toxic else -1
        pull = -sign / (1 + np.exp(np.clip(sign * score, -50, 50))) / n
        gradient = np.append(np.bincount(flat[side], pull[ends[side]], len(names)), pull.sum())
        return float(np.logaddexp(0, -sign * score).mean()), gradient

    for step in range(1, steps + 1):
        (_, as_toxic), (loss_toxic, toxic_clean), (loss_any, any_clean) = slope(0, True), slope(0, False), slope(1, False)
        clean = any_clean - prior * toxic_clean
        gradient = prior * as_toxic + clean if loss_any - prior * loss_toxic >= 0 else -clean
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        weights -= rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(0, np.abs(weights[:-1]) - shrink)
    return dict(zip([*names, ""], weights.tolist()))


def train(docs: DataFrame, toxic_ids: DataFrame, prior: float, id_col: str = "doc_id",
          text_col: str = "text") -> list[dict[str, float]]:
    """Classifiers from the texts of ``toxic_ids`` and a sample of all ``docs``.

    Samples are the rows with the lowest id hashes, up to ``CLASSIFIERS * TOXIC_TEXTS`` toxic
    texts and three times as many others, so that a repeated run picks the same ones."""
    order = F.xxhash64(F.col(id_col), F.lit("sample"))
    toxic = toxic_ids.select(id_col).distinct().orderBy(order, id_col).limit(CLASSIFIERS * TOXIC_TEXTS)
    n = min(CLASSIFIERS, max(1, toxic.count() // 500))
    others = docs.select(id_col).where(F.col(id_col).isNotNull()).distinct().orderBy(order, id_col).limit(n * ANY_TEXTS)
    member = F.pmod(F.xxhash64(id_col, F.lit("member")), F.lit(n)).alias("member")
    picked = toxic.select(id_col, F.lit(True).alias("toxic")).union(others.select(id_col, F.lit(False)))
    sample = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(picked), id_col).select(member, "toxic", "text")

    def run(rows: pa.Table) -> pa.Table:
        label, texts = rows["toxic"].to_pylist(), rows["text"].to_pylist()
        model = fit([t for t, x in zip(texts, label) if x], [t for t, x in zip(texts, label) if not x], prior)
        return pa.table({"member": pa.array([rows["member"][0].as_py()] * len(model), pa.int64()),
                         "feature": [*model], "weight": [*model.values()]})

    models: dict[int, dict[str, float]] = {}
    for member, feature, weight in sample.groupBy("member").applyInArrow(
            run, "member bigint, feature string, weight double").collect():
        models.setdefault(member, {})[feature] = weight
    return [dict(sorted(models[m].items())) for m in sorted(models)]


class Scorer:
    """The mean score of several classifiers."""

    def __init__(self, models: list[dict[str, float]]):
        self.bias = np.array([m[""] for m in models])
        names = sorted(set().union(*models) - {""})
        self.index = {f: i for i, f in enumerate(names)}
        self.weights = np.array([[m.get(f, 0.0) for m in models] for f in names]).reshape(-1, len(models))
        self.known: dict[str, tuple[int, ...]] = {}

    def score(self, text: str) -> float:
        hits: set[int] = set()
        for word in set(_WORDS(text.lower())):
            found = self.known.get(word)
            if found is None:
                found = self.known[word] = tuple(self.index[f] for f in word_features(word) if f in self.index)
            if found:
                hits.update(found)
        margin = self.bias + (self.weights[sorted(hits)].sum(axis=0) if hits else 0)
        return float((1 / (1 + np.exp(-np.clip(margin, -50, 50)))).mean())

    def scores(self, texts: Iterable[str]) -> list[float]:
        if len(self.known) > MEMORY:
            self.known.clear()
        return [self.score(t) for t in texts]


def score_documents(docs: DataFrame, models: list[dict[str, float]], threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for every document; higher scores are likelier toxic.

    Null and empty texts get the score of a text without any toxic sign."""
    scorers: list[Scorer] = []

    def score(texts: list[str]) -> dict[str, list]:
        if not scorers:
            scorers.append(Scorer(models))
        return {"score": scorers[0].scores(texts)}
    return map_texts(docs, score, "score double", text_col=text_col).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed quarter by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the documents that aren't held out, then score all.

    ``labels`` has ``doc_id`` and ``toxic``; only its ones are used as examples, and their share
    as the prior. Without any toxic example every score is 0."""
    seen = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    n, n_toxic = seen.agg(F.count(F.lit(1)), F.count_if(F.col("toxic") == 1)).first()
    models = [{"": -50.0}]
    if n_toxic:
        prior = min(0.9, max(0.001, n_toxic / n))
        models = train(docs.where(~held_out(F.col("doc_id"))), seen.where(F.col("toxic") == 1), prior) or models
    scored = score_documents(docs, models)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def corpus_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    return score_toxicity(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/labels.parquet"))
