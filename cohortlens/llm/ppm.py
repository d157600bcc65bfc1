"""Language-model scores by prediction by partial matching over bytes.

A trie of byte contexts is counted over the training documents. A byte is
predicted by the longest context that has seen it. Each shorter context costs an
escape, estimated from the number of distinct bytes that followed the longer one,
and those bytes are excluded from the shorter context's distribution. As the trie
is trained in advance, every byte's cost after every context is worked out once,
in a table of all grams that is spread over tasks by their contexts.
A document's score is the log10 probability of its bytes and its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import byte_sizes, materialize, read_table, shuffle_partitions, spans_of
from cohortlens.llm.word_model import word_scores

#: Bytes of a gram: a context of five and the byte that follows.
GRAM = 6
#: Bytes of the grams whose counts every task has. There are few of them, however large the corpus.
SHORT = 3
#: The most frequent grams, at most so many, are looked up in a broadcast table and the others joined.
MAX_COMMON = 1 << 22
#: What stands before a text, and the end, a byte that UTF-8 doesn't have.
START, END = b"\n" * (GRAM - 1), b"\xff"
CHUNK_BYTES = 2_000_000


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The gram that ends at each byte of each text and at its end, and the number of them by text."""
    raw = [START + (t or "").encode() + END for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    sizes = np.array([len(r) for r in raw])
    all_ = np.zeros(len(data) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        all_ = all_ << np.uint64(8) | data[i : len(data) - GRAM + 1 + i]
    ends = np.cumsum(sizes)
    inside = np.ones(len(data), bool)
    for i in range(GRAM - 1):
        inside[ends - sizes + i] = False
    return all_[inside[GRAM - 1 :]], sizes - (GRAM - 1)


def low_bytes(count: int) -> np.uint64:
    """A mask of the last bytes of a gram."""
    return np.uint64((1 << 8 * count) - 1)


@dataclass
class ContextTrie:
    """For each gram length from 1: sorted grams with their log10 probability, sorted contexts with their escape."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, leaves: np.ndarray, counts: np.ndarray, longest: int = GRAM, shorter_grams: ContextTrie | None = None) -> ContextTrie:
        """From distinct grams of length ``longest`` and their counts. Without any, all bytes are equally likely.

        ``shorter_grams`` has the first levels, counted over all grams. ``leaves`` can then be
        a part of the grams, if it has all that share the longest context of those levels' grams.
        """
        levels, lower, lower_keys = [], None, None
        if shorter_grams is not None:
            levels = list(shorter_grams.levels)
            lower_keys, lower = levels[-1][0], 10 ** levels[-1][1]
        for size in range(len(levels) + 1, longest + 1):
            keys, at = np.unique(leaves & low_bytes(size), return_inverse=True)
            seen = np.bincount(at, counts, len(keys)).astype(float)
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, distinct = np.bincount(of, seen, len(contexts)), np.bincount(of, minlength=len(contexts))
            chance = seen / (total + distinct)[of]
            shorter = np.full(len(keys), 1 / 256) if lower is None else lower[np.searchsorted(lower_keys, keys & low_bytes(size - 1))]
            excluded = np.bincount(of, shorter, len(contexts))
            escape = distinct / (total + distinct) / np.maximum(1 - excluded, 1e-12)
            levels.append((keys, np.log10(chance), contexts, np.log10(escape)))
            lower, lower_keys = chance, keys
        return cls(levels)

    def costs(self, found: np.ndarray) -> np.ndarray:
        """The log10 probability of the last byte of each gram, given the bytes before it."""
        out, todo = np.zeros(len(found)), np.arange(len(found))
        for size in range(GRAM, 0, -1):
            keys, chance, contexts, escape = self.levels[size - 1]
            if not len(keys):
                continue
            own = found[todo] & low_bytes(size)
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            hit = keys[at] == own
            out[todo[hit]] += chance[at[hit]]
            todo, own = todo[~hit], own[~hit] >> np.uint64(8)
            at = np.minimum(np.searchsorted(contexts, own), len(contexts) - 1)
            known = contexts[at] == own
            out[todo[known]] += escape[at[known]]
        out[todo] += np.log10(1 / 256)
        return out


def count_grams(rows: DataFrame) -> DataFrame:
    """``gram, times, learned`` from rows ``text, train``: how often all rows have each gram, and the training rows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {label: (np.zeros(0, np.uint64), np.zeros(0, np.int64)) for label in (True, False)}
        for batch in batches:
            for label, (keys, counts) in held.items():
                column = batch.filter(pc.equal(batch["train"], label))["text"]
                for start, end in spans_of(byte_sizes(column), CHUNK_BYTES):
                    new, times = np.unique(grams(column[start:end].to_pylist())[0], return_counts=True)
                    both, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
                    keys, counts = both, np.bincount(at, np.concatenate([counts, times]), len(both)).astype(np.int64)
                held[label] = keys, counts
        for label, (keys, counts) in held.items():
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts), pa.array(counts * label)], ["gram", "times", "learned"])

    return rows.mapInArrow(counted, "gram long, times long, learned long").groupBy("gram").agg(F.sum("times").alias("times"), F.sum("learned").alias("learned"))


def gram_costs(counts: DataFrame) -> DataFrame:
    """``gram, times, cost`` of each row of ``count_grams``: the log10 probability of its last byte, given the others.

    A gram's cost depends on the grams that share its last ``SHORT`` context bytes, so these
    meet in one task, and on the counts of all shorter grams.
    """
    learned = counts.where("learned > 0")
    short = learned.groupBy(F.col("gram").bitwiseAND(F.lit(int(low_bytes(SHORT)))).alias("gram")).agg(F.sum("learned").alias("learned")).toArrow()
    shared = counts.sparkSession.sparkContext.broadcast(ContextTrie.build(short["gram"].to_numpy().astype(np.uint64), short["learned"].to_numpy(), SHORT))

    def costed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [[b[n].to_numpy() for n in ("gram", "times", "learned")] for b in batches]
        if not found:
            return
        keys, times, seen = (np.concatenate(x) for x in zip(*found, strict=True))
        leaves = keys.astype(np.uint64)
        costs = ContextTrie.build(leaves[seen > 0], seen[seen > 0], shorter_grams=shared.value).costs(leaves)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(times), pa.array(costs)], ["gram", "times", "cost"])

    context = F.shiftright("gram", 8).bitwiseAND(F.lit(int(low_bytes(SHORT))))
    return counts.repartition(shuffle_partitions(counts), context).mapInArrow(costed, "gram long, times long, cost double")


def common_grams(costs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent grams, sorted, and their costs."""
    least, held = None, 0
    for row in costs.groupBy(F.floor(F.log2("times") * 8).alias("step")).agg(F.min("times").alias("least"), F.count("*").alias("n")).orderBy(F.desc("step")).collect():
        held += row.n
        if held > MAX_COMMON:
            break
        least = row.least
    kept = costs.where(F.lit(False) if least is None else F.col("times") >= least).select("gram", "cost").toArrow()
    keys, values = kept["gram"].to_numpy(), kept["cost"].to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order]


def gram_scores(rows: DataFrame, training: Column) -> DataFrame:
    """``key, score``: the log10 probability of each text of ``key, text``, once for each ``key``.

    Rows of one key must be repeats of one row. Null texts are empty and cost only their end.
    """
    costs = materialize(gram_costs(materialize(count_grams(rows.select("text", F.coalesce(training, F.lit(False)).alias("train"))), "byte-grams")), "gram-costs")
    shared = rows.sparkSession.sparkContext.broadcast(common_grams(costs))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = shared.value
        for batch in batches:
            for start, end in spans_of(byte_sizes(batch["text"]), CHUNK_BYTES):
                part = batch.slice(start, end - start)
                found, sizes = grams(part["text"].to_pylist())
                # Grams repeat, so each distinct one is looked up once.
                distinct, of = np.unique(found.astype(np.int64), return_inverse=True)
                at = np.searchsorted(keys, distinct).clip(max=max(len(keys) - 1, 0))
                is_common = keys[at] == distinct if len(keys) else np.zeros(len(distinct), bool)
                cost = np.where(is_common, values[at], 0.0) if len(keys) else np.zeros(len(distinct))
                rare = ~is_common[of]
                ends = np.concatenate([[0], np.cumsum(np.add.reduceat(rare.astype(np.int64), np.cumsum(sizes) - sizes))])
                sums = np.add.reduceat(cost[of], np.cumsum(sizes) - sizes)
                yield pa.RecordBatch.from_arrays([part["key"], pa.array(sums), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(distinct[of[rare]]))], ["key", "cost", "rare"])

    found = materialize(rows.select("key", "text").mapInArrow(scored, "key long, cost double, rare array<long>"), "document-grams")
    rare = found.select("key", F.explode("rare").alias("gram")).join(costs, "gram")
    parts = found.select("key", "cost", F.lit(1).alias("repeats")).union(rare.select("key", "cost", F.lit(0)))
    return parts.groupBy("key").agg((F.sum("cost") / F.sum("repeats")).alias("score"))


def row_key(doc_id: Column, text: Column) -> Column:
    """A key that only repeats of a row share."""
    return F.xxhash64(doc_id, text)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all rows of ``doc_id, text``, learning from those that aren't held out.

    Returns ``doc_id, held_out``, the token counts and score of the word model
    (``n_tokens, n_known, train_tokens, base_score``) and ``score``. Repeated rows
    are scored alike and returned as often as they come; an empty table gives no rows.
    """
    rows = docs.select("doc_id", "text", held_out.alias("held_out"), row_key(F.col("doc_id"), F.col("text")).alias("key"))
    scored = gram_scores(rows, ~F.col("held_out"))
    words = word_scores(rows, ~F.col("held_out"))
    return rows.select("doc_id", "held_out", "key").join(scored, "key").join(words, "key").select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a tenth of them, by the CRC-32 of the id as text, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return score_documents(read_table(spark, sf_dir, "documents"), held_out)
