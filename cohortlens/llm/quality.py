"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its evidence is a few counts over its characters and
words and those of the lines before and after it; a transition weight ties
neighbouring lines together. A document's score is the mean probability that its
lines are good, weighted by their length, from the forward-backward recursion.

The field is fitted on a bounded sample of labelled documents, whose lines take
their document's label. Everything else runs over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_table

#: The most labelled documents used to fit, and the most lines that they have together.
TRAINING_DOCUMENTS, TRAINING_LINES = 3000, 200_000
#: Longer documents are fitted in parts, each a chain of its own.
PART_LINES = 64
STEPS, RATE, PENALTY = 250, 0.1, 1e-3

UPPER = bytes(range(ord("A"), ord("Z") + 1))
LETTERS = UPPER + UPPER.lower() + bytes(range(128, 256))
DIGITS = b"0123456789"
STOPS = b".,;:'\"()- \t\r"


def line_features(line: str) -> list[float]:
    """Evidence from one line: shares of kinds of characters, word lengths and repeated words."""
    raw = line.encode()
    size, words = len(raw) or 1, raw.split()
    count, distinct = len(words) or 1, len(set(words))
    letters = len(raw) - len(raw.translate(None, LETTERS))
    return [
        len(raw.translate(None, LETTERS + DIGITS + STOPS)) / size,
        (len(raw) - len(raw.translate(None, UPPER))) / (letters or 1),
        (len(raw) - len(raw.translate(None, DIGITS))) / size,
        1 - distinct / count,
        math.log1p(count / (distinct or 1)),
        min(len(raw) / count, 40) / 10,
        math.log1p(len(raw)) / 5,
        float(not words),
    ]


def document_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of evidence for each line, its neighbours' beside its own, and the lines' lengths."""
    lines = (text or "").split("\n")
    own = np.array([line_features(line) for line in lines])
    edge = np.zeros((1, own.shape[1]))
    rows = np.hstack([np.ones((len(own), 1)), own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])
    return rows, np.array([len(line) + 1 for line in lines], float)


@dataclass
class LineField:
    """Weights of the evidence for a good line, and the log-weights of the four transitions."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def line_probabilities(self, rows: np.ndarray) -> np.ndarray:
        """The probability that each line is good, given all lines."""
        evidence = ((rows - self.mean) / self.scale) @ self.weights
        (bb, bg), (gb, gg) = self.transitions.tolist()
        forward = _messages(evidence.tolist(), bb, bg, gb, gg)
        backward = _messages(evidence[::-1].tolist(), bb, gb, bg, gg)[::-1]
        return 1 / (1 + np.exp(-np.clip(evidence + forward + backward, -500, 500)))

    def score(self, text: str | None) -> float:
        """Quality from 0 to 1; an empty text is one empty line."""
        rows, lengths = document_features(text)
        return float(np.average(self.line_probabilities(rows), weights=lengths))


def _messages(evidence: list[float], bb: float, bg: float, gb: float, gg: float) -> np.ndarray:
    """Log-odds that each line gets from all lines before it."""
    out, odds = [0.0], 0.0
    for e in evidence[:-1]:
        odds += e
        good, bad = (max(x, odds + y) + math.log1p(math.exp(-abs(x - odds - y))) for x, y in ((bg, gg), (bb, gb)))
        odds = good - bad
        out.append(odds)
    return np.array(out)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis)
    return top + np.log(np.exp(x - np.expand_dims(top, axis)).sum(axis=axis))


def fit(documents: list[np.ndarray], labels: list[int]) -> LineField:
    """Maximise the likelihood of the line labels by gradient steps of the exact expectations.

    Without documents of both labels nothing can be learned: every score is then one half.
    """
    width = 1 + 3 * len(line_features(""))
    if len(set(labels)) < 2:
        return LineField(np.zeros(width), np.ones(width), np.zeros(width), np.zeros((2, 2)))
    parts = [(d[i : i + PART_LINES], label, 1 / len(d) / len(documents)) for d, label in zip(documents, labels, strict=True) for i in range(0, len(d), PART_LINES)]
    parts.sort(key=lambda part: -len(part[0]))
    lengths, good, weight = (np.array(values) for values in zip(*((len(rows), label, share) for rows, label, share in parts), strict=True))
    rows = np.concatenate([part[0] for part in parts])
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
    mean[0], scale[0] = 0, 1
    longest = int(lengths[0])
    alive = (lengths[None, :] > np.arange(longest)[:, None]).sum(axis=1)  # parts with a line t: the first ones
    cells = np.zeros((longest, len(parts), width))
    here = np.arange(longest)[:, None] < lengths[None, :]
    cells.transpose(1, 0, 2)[here.T] = (rows - mean) / scale
    # Each document counts alike, whatever its number of lines.
    share = here * weight[None, :]
    weights, moves, state = np.zeros(width), np.zeros((2, 2)), np.zeros((2, width + 4))
    pairs = np.zeros((2, 2))
    for label in (0, 1):
        pairs[label, label] = ((lengths - 1) * weight)[good == label].sum()
    for step in range(1, STEPS + 1):
        evidence = np.stack([np.zeros(here.shape), cells @ weights], axis=2)
        ahead, back = evidence.copy(), np.zeros(evidence.shape)
        for t in range(1, longest):
            n = alive[t]
            ahead[t, :n] += _log_sum(ahead[t - 1, :n, :, None] + moves, 1)
        for t in range(longest - 2, -1, -1):
            n = alive[t + 1]
            back[t, :n] = _log_sum(moves + (evidence[t + 1, :n] + back[t + 1, :n])[:, None, :], 2)
        both = ahead + back
        total = _log_sum(both, 2)
        expected = np.exp(both[:, :, 1] - total)
        slope = np.einsum("td,tdf->f", (good[None, :] - expected) * share, cells) - PENALTY * weights
        joint = ahead[:-1, :, :, None] + moves + (evidence[1:] + back[1:])[:, :, None, :] - total[:-1, :, None, None]
        turn = pairs - (np.exp(np.minimum(joint, 0)) * (share[:-1] * here[1:])[:, :, None, None]).sum(axis=(0, 1)) - PENALTY * moves
        gradient = np.concatenate([slope, turn.ravel()])
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient**2
        move = RATE * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights, moves = weights + move[:width], moves + move[width:].reshape(2, 2)
    return LineField(mean, scale, weights, moves)


def fit_labelled(labelled: DataFrame) -> LineField:
    """Fit on whole texts of rows ``doc_id, text, label``, chosen by a hash of the id.

    Documents are taken until there are ``TRAINING_DOCUMENTS`` of them or ``TRAINING_LINES`` lines.
    """
    order = [F.xxhash64("doc_id"), "doc_id", "label"]
    chosen = labelled.where("label IN (0, 1)").orderBy(*order).limit(TRAINING_DOCUMENTS)
    lines = F.sum(F.size(F.split(F.coalesce("text", F.lit("")), "\n"))).over(Window.orderBy(*order))
    chosen = chosen.withColumn("lines", lines).where(F.col("lines") <= TRAINING_LINES)

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        found = [document_features(t.as_py())[0].ravel() for t in texts]
        return pa.array(found, pa.list_(pa.float64()))

    rows = chosen.select("doc_id", "label", evidence("text").alias("evidence")).collect()
    rows.sort(key=lambda r: (r.doc_id is None, r.doc_id, r.label))
    width = 1 + 3 * len(line_features(""))
    return fit([np.array(r.evidence).reshape(-1, width) for r in rows], [int(r.label) for r in rows])


def quality_column(text: Column, field: LineField) -> Column:
    """The quality score of a text column."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([field.score(t.as_py()) for t in batch], pa.float64())

    return scored(text)


def held_out(doc_id: Column) -> Column:
    """Rows kept from training: a third of them, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_documents(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit on the documents that ``labels`` (``doc_id, quality``) marks and that aren't held out."""
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    # Only the ids of the sample are joined with the texts.
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(TRAINING_DOCUMENTS)
    return fit_labelled(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document."""
    docs = read_table(spark, sf_dir, "documents")
    scored = docs.select("doc_id", quality_column(F.col("text"), fit_documents(docs, read_table(spark, sf_dir, "labels"))).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
