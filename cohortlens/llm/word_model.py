"""Word frequencies of a corpus, and each document's score under them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.corpus import byte_sizes, materialize, spans_of
from cohortlens.llm.shingles import words_of

CHUNK_CHARS = 4_000_000
SMOOTHING = 0.1
#: Words with at least this share of all tokens are broadcast, so there are at most a million.
COMMON_SHARE = 1e-6
#: The hash of the token that ends each document; no word has it as its text.
END = np.int64(np.uint64(xxhash.xxh64_intdigest(b" end", 42)).view(np.int64))


def tokens_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the distinct tokens, and the index of its hash and of its text for each token."""
    found = [words_of(t) for t in texts]
    seen = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(found)))}
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in seen), np.uint64, len(seen)).view(np.int64)
    used = np.fromiter(map(seen.__getitem__, chain.from_iterable(found)), np.int64)
    docs = np.repeat(np.arange(len(found)), [len(f) for f in found])
    ends = np.full(len(found), len(hashes))
    return np.append(hashes, END), np.concatenate([used, ends]), np.concatenate([docs, np.arange(len(found))])


def chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose ``text`` columns are of a limited size."""
    for start, end in spans_of(byte_sizes(batch.column("text")), CHUNK_CHARS):
        yield batch.slice(start, end - start)


def count_words(rows: DataFrame) -> DataFrame:
    """``word, times, learned`` from rows ``text, train``: the hash of each token, how often all rows have it, and the training rows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(map(chunks, batches)):
            hashes, used, docs = tokens_of(part.column("text").to_pylist())
            train = part.column("train").to_numpy(zero_copy_only=False)
            times, learned = np.bincount(used, minlength=len(hashes)), np.bincount(used[train[docs]], minlength=len(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(times), pa.array(learned)], ["word", "times", "learned"])

    return rows.mapInArrow(counted, "word long, times long, learned long").groupBy("word").agg(F.sum("times").alias("times"), F.sum("learned").alias("learned"))


def word_scores(rows: DataFrame, training: Column) -> DataFrame:
    """Score rows ``key, text`` by the smoothed frequency of their words in the training rows.

    Returns ``key, n_tokens, n_known, train_tokens, base_score`` once for each ``key``; rows of one key
    must be repeats of one row, and all of them count in training. A document's tokens
    are its words and one end. Common words are looked up in a broadcast table of bounded
    size. The others are joined with their counts; as none of them is common, no key of that join is hot.
    """
    counts = materialize(count_words(rows.select("text", training.alias("train"))), "word-counts")
    times, total, distinct = (x or 0 for x in counts.agg(F.sum("times"), F.sum("learned"), F.count_if(F.col("learned") > 0)).first())
    common = counts.where(F.col("times") >= COMMON_SHARE * times).orderBy("word").toArrow()
    learned = common["learned"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast((common["word"].to_numpy(), learned > 0, np.log10(learned + SMOOTHING)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, known, logs = shared.value
        for part in chain.from_iterable(map(chunks, batches)):
            hashes, used, docs = tokens_of(part.column("text").to_pylist())
            at = np.searchsorted(words, hashes).clip(max=max(len(words) - 1, 0))
            is_common = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
            here = is_common[used]
            rare, of = hashes[used[~here]], docs[~here]
            order = np.argsort(of, kind="stable")
            ends = np.searchsorted(of[order], np.arange(part.num_rows + 1))
            sums = [np.bincount(docs[here], x[at[used[here]]], part.num_rows) for x in (known, logs)]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(np.bincount(docs, minlength=part.num_rows)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(float)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare[order]))],
                ["key", "tokens", "known", "logs", "rare"],
            )

    found = materialize(rows.select("key", "text").mapInArrow(scored, "key long, tokens long, known long, logs double, rare array<long>"), "document-words")
    rare = found.select("key", F.explode("rare").alias("word")).join(counts, "word")
    parts = found.select("key", "tokens", "known", "logs", F.lit(1).alias("repeats")).union(
        rare.select("key", F.lit(0), (F.col("learned") > 0).cast("long"), F.log10(F.col("learned") + SMOOTHING), F.lit(0))
    )
    sums = parts.groupBy("key").agg(*(F.sum(c).alias(c) for c in parts.columns[1:]))
    each = lambda c: F.col(c) / F.col("repeats")
    return sums.select(
        "key", each("tokens").cast("long").alias("n_tokens"), each("known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (each("logs") - each("tokens") * F.log10(F.lit(total + SMOOTHING * (distinct + 1)))).alias("base_score"),
    )
