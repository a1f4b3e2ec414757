"""Toxic passages by maximum-scoring segments of token log-odds.

Each token scores its log-odds of coming from a toxic text.  Runs of tokens
whose scores add up to more than chance allows are toxic passages; all of them
are found in one pass.  How high chance alone gets in a text of a given length
follows an extreme-value distribution, fitted on clean labelled texts, and the
passages of a text combine into one probability.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.llm.common import table, texts
from filmlytics.llm.decontamination import words_of
from filmlytics.session import ship_library

#: Token and stem counts are kept in this many hash buckets.
BUCKETS = 1 << 20
#: Bytes of a token that make its stem.
STEM = 5
#: Strength, in tokens, of the priors: of the base rate on a stem, and of the stem on a token.
STEM_PRIOR, TOKEN_PRIOR = 20.0, 5.0
#: What every token costs: one must be twelve times as likely in toxic text to raise a run's score.
DRIFT = 2.5
#: Labelled rows that training reads at most, drawn by a hash of their id.
TRAINING_ROWS = 24_000


@dataclass
class Model:
    """Log-odds tables, and the extreme-value and logistic parameters that turn segments into a probability."""

    token: np.ndarray  # toxic and clean counts by token bucket
    stem: np.ndarray  # log-odds prior mean by stem bucket, as a probability
    base: float
    rate: float = 1.0
    log_k: float = 0.0
    slope: float = 1.0
    offset: float = 0.0


def hashed(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    n = len(words)
    tokens = np.fromiter(map(crc32, words), np.uint32, n) % BUCKETS
    return tokens, np.fromiter(map(crc32, [w[:STEM] for w in words]), np.uint32, n) % BUCKETS


def token_scores(model: Model, text: bytes) -> np.ndarray:
    words = words_of(text)
    tokens, stems = hashed(words)
    toxic, clean = model.token[0, tokens], model.token[1, tokens]
    share = (toxic + TOKEN_PRIOR * model.stem[stems]) / (toxic + clean + TOKEN_PRIOR)
    return np.log(share / (1 - share)) - math.log(model.base / (1 - model.base)) - DRIFT


def maximal_segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal-scoring runs as (score, start, end), in linear time.

    Runs are disjoint; none can be made longer or shorter without losing score.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    stack: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, last run that begins lower
    for i in np.flatnonzero(scores > 0).tolist():
        start, low, high = i, float(sums[i]), float(sums[i + 1])
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= low:
                j = stack[j][4]
            if j < 0 or stack[j][3] >= high:
                stack.append((start, i + 1, low, high, j))
                break
            start, low = stack[j][0], stack[j][2]
            del stack[j:]
    return [(high - low, start, end) for start, end, low, high, _ in stack]


def best_segment(scores: np.ndarray) -> float:
    if not len(scores):
        return 0.0
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    return float(np.max(sums - np.minimum.accumulate(sums)))


def surprise(model: Model, runs: list[float], n: int) -> float:
    """Minus the logarithm of the chance that ``n`` clean tokens have runs that score so much, best first."""
    if not n:
        return 0.0
    total, most = 0.0, 0.0
    for r, score in enumerate(runs, 1):
        x = model.rate * score - model.log_k - math.log(n)
        if r == 1:
            most = math.log1p(math.exp(min(x, 30))) if x < 30 else x
        if x <= 1:
            break
        total += x
        most = max(most, total - (r - 1) * math.log(total) + math.lgamma(r + 1) + math.lgamma(r))
    return most


def toxic_runs(model: Model, scores: np.ndarray) -> tuple[float, list[tuple[int, int]]]:
    """The surprise of a text's scores, and its significant runs in order."""
    n = len(scores)
    best = best_segment(scores)
    if not n or model.rate * best - model.log_k - math.log(n) <= 1:
        return surprise(model, [best], n), []
    found = sorted(maximal_segments(scores), reverse=True)
    least = (model.log_k + math.log(n) + 1) / model.rate
    return surprise(model, [s for s, _, _ in found], n), sorted((a, b) for s, a, b in found if s > least)


def labelled(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text, toxic, fold`` of at most ``rows`` labelled documents outside the held-out third."""
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    usable = labels.select(labels["doc_id"].cast("long").alias("doc_id"), labels["toxic"].cast("int").alias("toxic")).where(
        F.col("toxic").isin(0, 1) & (part != 1)
    )
    few = usable.orderBy(F.xxhash64("doc_id"), "toxic").limit(rows).withColumn("fold", part.cast("int"))
    return texts(docs).join(F.broadcast(few), "doc_id").select("text", "toxic", "fold")


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model | None:
    """Fit on the labelled rows; None unless both labels occur in either fold.

    One fold gives the token counts, the other the chance and probability
    parameters, so rare words of the counted texts don't flatter the fit.
    """
    ship_library(docs.sparkSession)
    sample = labelled(docs, labels, rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 2, BUCKETS), np.int32)
        for batch in batches:
            for text, toxic in zip(batch["text"].cast(pa.binary()), batch["toxic"].to_pylist()):
                for k, at in enumerate(hashed(words_of(text.as_py()))):
                    np.add.at(sums[k, 1 - toxic], at, 1)
        for k in (0, 1):
            at = np.flatnonzero(sums[k].any(0))
            columns = [np.full(len(at), k, np.int32), at.astype(np.int32), *sums[k][:, at].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["kind", "bucket", "toxic", "clean"])

    kinds = "kind int, bucket int, toxic long, clean long"
    counted = sample.where("fold = 0").select("text", "toxic").mapInArrow(count, kinds)
    got = counted.groupBy("kind", "bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow()
    sums = np.zeros((2, 2, BUCKETS), np.float32)
    sums[got["kind"].to_numpy(), 0, got["bucket"].to_numpy()] = got["toxic"].to_numpy()
    sums[got["kind"].to_numpy(), 1, got["bucket"].to_numpy()] = got["clean"].to_numpy()
    toxic, clean = (float(x) for x in sums[0].sum(1, np.float64))
    if not toxic or not clean:
        return None
    base = toxic / (toxic + clean)
    model = Model(sums[0], (sums[1, 0] + STEM_PRIOR * base) / (sums[1].sum(0) + STEM_PRIOR), base)
    return calibrate(model, sample.where("fold <> 0"))


def calibrate(model: Model, sample: DataFrame) -> Model | None:
    """Fits the chance of clean runs to the best run of each text, then the probability to the surprise of all its runs."""

    def measured(value: Callable[[Model, np.ndarray], float]) -> tuple[np.ndarray, ...]:
        """For every text with words: ``value`` of its scores, its label and its number of words."""
        shared = sample.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = [token_scores(shared.value, text.as_py()) for text in batch["text"].cast(pa.binary())]
                columns = [pa.array([value(shared.value, s) for s in scores], pa.float64()), batch["toxic"], pa.array(map(len, scores), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["x", "toxic", "n"])

        got = sample.select("text", "toxic").mapInArrow(run, "x double, toxic int, n long").where("n > 0").toArrow()
        return tuple(got[name].to_numpy() for name in ("x", "toxic", "n"))

    best, toxic, length = measured(lambda _, scores: best_segment(scores) if len(scores) else 0.0)
    if len({*toxic.tolist()}) < 2:
        return None
    quiet = best[toxic == 0]
    middle = np.quantile(quiet, 0.9)  # a few clean labels are wrong; they must not widen the distribution
    quiet, n = quiet[quiet <= middle], length[toxic == 0][quiet <= middle]
    model.rate = float(np.pi / math.sqrt(6) / max(quiet.std(), 0.2))
    model.log_k = float((model.rate * quiet - np.log(n)).mean() - np.euler_gamma)
    x, toxic, _ = measured(lambda m, scores: toxic_runs(m, scores)[0])
    model.slope, model.offset = logistic(np.log1p(x), toxic)
    return model


def logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic fit with a weak ridge, by Newton's method."""
    design, w = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2), design.T @ (y - p) - 1e-2 * w)
        w += np.clip(step, -5, 5)
    return max(float(w[0]), 0.0), float(w[1])


def score_texts(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, score, n_tokens, passages`` of every row: the probability of toxicity and the toxic runs of words.

    Missing texts count as empty and get the lowest score; repeated rows stay
    repeated; other columns are ignored.  Without a model every score is 0.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            scores, sizes, passages = [], [], []
            for text in batch["text"].cast(pa.binary()):
                values = token_scores(m, text.as_py()) if m else np.zeros(0)
                x, runs = toxic_runs(m, values) if m else (0.0, [])
                scores.append(1 / (1 + math.exp(-min(max(m.slope * math.log1p(x) + m.offset, -30), 30))) if m else 0.0)
                sizes.append(len(values))
                passages.append([{"start": a, "end": b} for a, b in runs])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            columns = [batch["doc_id"], pa.array(scores, pa.float64()), pa.array(sizes, pa.int64()), pa.array(passages, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "n_tokens", "passages"])

    return texts(docs).mapInArrow(run, "doc_id long, score double, n_tokens long, passages array<struct<start:int,end:int>>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model trained on the labels outside the held-out third."""
    docs = table(spark, tables_dir, "documents")
    scored = score_texts(docs, train(docs, table(spark, tables_dir, "labels")))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages"
    )
