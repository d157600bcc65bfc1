"""Threshold-scaled sketches of documents, for containment between very unequal texts.

A sketch keeps every hash of a word shingle below a fixed fraction of the hash
range. Sketches of parts merge into that of the whole, and the hashes that two
sketches share below the threshold estimate how much of the smaller text lies in
the larger one. Texts too short to have ``LEAST`` hashes there keep their smallest
ones, so they can be compared as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_table
from cohortlens.llm.shingles import shingle_hashes, words_of

SHINGLE_WORDS = 5
THRESHOLD, LEAST = np.uint64(2**64 // 16), 32


def keep(hashes: np.ndarray) -> np.ndarray:
    """The distinct hashes below the threshold, or the ``LEAST`` smallest if those are more."""
    hashes = np.unique(hashes)
    return hashes[: max(LEAST, int(np.searchsorted(hashes, THRESHOLD)))]


def sketch(text: str | None) -> np.ndarray:
    """The sketch of a text; null texts and texts without words have an empty one."""
    return keep(shingle_hashes(words_of(text), SHINGLE_WORDS))


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of all shingles of two texts."""
    return keep(np.concatenate([a, b]))


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other text holds too.

    Only the range that both sketches cover counts. Two empty sketches are alike, and an
    empty one is unlike any other.
    """
    if np.array_equal(a, b):
        return 1.0
    covered = min((max(THRESHOLD, x[-1]) for x in (a, b) if len(x) >= LEAST), default=np.uint64(2**64 - 1))
    a, b = (x[: np.searchsorted(x, covered, "right")] for x in (a, b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b)) if len(a) and len(b) else 0.0


def to_text(hashes: np.ndarray) -> str:
    """A sketch as text: 16 hexadecimal digits for each hash, in ascending order."""
    return hashes.astype(">u8").tobytes().hex()


def from_text(text: str) -> np.ndarray:
    """The sketch that ``to_text`` wrote."""
    return np.frombuffer(bytes.fromhex(text), ">u8").astype(np.uint64)


def sketch_column(text: Column) -> Column:
    """The sketch of a text column, written by ``to_text``."""

    @F.arrow_udf("string")
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([to_text(sketch(t.as_py())) for t in batch], pa.string())

    return sketched(text)


def in_blocks(docs: DataFrame) -> DataFrame:
    """Spread ``doc_id, text`` over blocks of descending ``doc_id``, each with the row that follows it.

    Adds ``block`` and ``own``: false marks the copy of the following row. The last
    block is followed by the first row of all. Texts are shuffled once. Null ids come last.
    """
    blocks = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    steps = [i / blocks for i in range(1, blocks)]
    bounds = np.unique(docs.select(F.percentile_approx("doc_id", steps, 20 * blocks)).first()[0] or []) if steps else np.zeros(0)
    block_of = _arrow_long(lambda ids: np.searchsorted(bounds, ids.fill_null(-(2**63)).to_numpy(zero_copy_only=False)))
    placed = docs.select("doc_id", "text", block_of("doc_id").alias("block"))
    firsts = placed.groupBy("block").agg(F.max("doc_id").alias("first")).orderBy(F.desc("block")).collect()
    follows: dict[int | None, list[int]] = {}
    for row, after in zip(firsts, firsts[1:] + firsts[:1], strict=True):
        follows.setdefault(after.first, []).append(row.block)

    @F.arrow_udf("array<long>")
    def extra(ids: pa.Array) -> pa.Array:
        return pa.array([follows.get(i, []) for i in ids.to_pylist()], pa.list_(pa.int64()))

    own = placed.withColumn("to", F.concat(F.array("block"), extra("doc_id")))
    copies = own.select("doc_id", "text", F.posexplode("to").alias("copy", "block"))
    spread = copies.select("block", (F.col("copy") == 0).alias("own"), "doc_id", "text").repartitionByRange(blocks, "block")
    return spread.sortWithinPartitions("block", F.desc("own"), F.col("doc_id").desc_nulls_last(), "text")


def _arrow_long(function):
    return F.arrow_udf(lambda ids: pa.array(function(ids), pa.int64()), "long")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Compare each document's sketch with that of an edited text and of the next document.

    In the edited text the start of the next document, by descending ``doc_id``, replaces
    the second half. ``docs`` has ``doc_id`` and ``text``; a null text is empty, a single
    row is followed by itself, and an empty table gives no rows.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = None, []
        for batch in batches:
            for block, own, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                text = text or ""
                now = (block, own, doc_id, text, sketch(text))
                if held and held[0] == block and held[1]:
                    rows.append(row_of(held, now))
                held = now
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    def row_of(doc: tuple, after: tuple) -> dict:
        _, _, doc_id, text, own = doc
        half = len(text) // 2
        edited = text[: len(text) - half] + after[3][:half]
        changed = sketch(edited)
        return {
            "doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            "fingerprint": to_text(own), "edited_fingerprint": to_text(changed),
            "near_edited": containment(own, changed), "near_next": containment(own, after[4]),
        }

    text, number = pa.string(), pa.float64()
    schema = pa.schema({
        "doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": text, "fingerprint": text,
        "edited_fingerprint": text, "near_edited": number, "near_next": number,
    })
    columns = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_blocks(docs).mapInArrow(compared, columns)


def document_sketches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sketch every document and its edited text, and compare the sketches."""
    return compare_edited(read_table(spark, sf_dir, "documents"))
