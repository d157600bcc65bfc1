"""Exact duplicates of documents, by polynomial fingerprints of their chunks.

A text's UTF-8 bytes are the coefficients of a polynomial, taken at two bases
modulo a prime. The fingerprint of joined chunks is the sum of the chunks' own
fingerprints, each shifted by the bytes that follow it, so the chunks of a very
long text are hashed by different tasks and then only added up. Texts of equal
length and fingerprint are compared chunk by chunk before they count as equal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import materialize, read_table

MODULUS = (1 << 61) - 1
#: Two arbitrary bases; any numbers from 256 up to the modulus serve.
BASES = (1_000_000_000_000_000_003, 1_234_567_890_123_456_789)
CHUNK_BYTES = 1 << 16
#: What texts of one content share: their length in bytes and both sums.
PRINT = ("n_bytes", "first", "second")


def powers(base: int) -> np.ndarray:
    """``base`` to the powers ``CHUNK_BYTES - 1 .. 0``; row 0 has the low 32 bits of each, row 1 the others."""
    found = [1]
    for _ in range(CHUNK_BYTES - 1):
        found.append(found[-1] * base % MODULUS)
    whole = np.array(found[::-1], np.uint64)
    return np.stack([whole & np.uint64(0xFFFFFFFF), whole >> np.uint64(32)])


def shifted_hash(bases: Sequence[int]):
    """A column function of a chunk and the number of bytes behind it in its text."""

    @F.arrow_udf("first long, second long")
    def hashed(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tables = [powers(base) for base in bases]
        for chunks, rest in batches:
            sums: list[list[int]] = [[] for _ in bases]
            for chunk, behind in zip(chunks, rest.to_pylist(), strict=True):
                values = np.frombuffer(chunk.as_buffer(), np.uint8).astype(np.uint64)
                for base, table, into in zip(bases, tables, sums, strict=True):
                    low, high = (int(row[CHUNK_BYTES - len(values) :] @ values) for row in table)
                    into.append((low + (high << 32)) * (pow(base, behind, MODULUS) if behind else 1) % MODULUS)
            yield pa.StructArray.from_arrays([pa.array(s, pa.int64()) for s in sums], ["first", "second"])

    return hashed


def cut(data: Column) -> Column:
    """The chunks of a binary value, in order."""
    starts = F.sequence(F.lit(0), F.floor((F.octet_length(data) - 1) / CHUNK_BYTES).cast("int"))
    return F.transform(starts, lambda i: F.substr(data, i * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))


def exact_duplicates(docs: DataFrame, bases: Sequence[int] = BASES) -> DataFrame:
    """Find the documents with equal texts and keep the one with the largest ``doc_id``.

    Returns one row for each row of ``docs`` (``doc_id, text`` and any others):
    ``doc_id, keep_id, group_size, kept, text_sha256``. A null text is an empty
    one. A null ``doc_id`` is smaller than all others. Of repeated rows one is kept
    at most. An empty table gives no rows.

    Groups of any size are counted before they are shuffled, and the comparison sends
    on two chunks for each place of a text at most, however many copies a task holds.
    Different texts with one fingerprint are told apart by their SHA-256.
    """
    hashed = shifted_hash(bases)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    texts = texts.withColumn("n_bytes", F.octet_length("data").cast("long"))
    short = texts.where(F.col("n_bytes") <= CHUNK_BYTES).withColumn("print", hashed("data", F.lit(0)))
    short = short.select("doc_id", "data", "n_bytes", "print.*")

    # Written once, the chunks of long texts are dealt to tasks like any other rows.
    long = texts.where(F.col("n_bytes") > CHUNK_BYTES).withColumn("row", F.monotonically_increasing_id())
    long = materialize(long.select("row", "doc_id", "n_bytes", F.sha2("data", 256).alias("text_sha256"), F.posexplode(cut(F.col("data"))).alias("place", "data")), "long-text-chunks")
    behind = F.greatest(F.col("n_bytes") - (F.col("place") + 1) * CHUNK_BYTES, F.lit(0))
    total = lambda c: (F.sum(F.col(c).cast("decimal(20,0)")) % MODULUS).cast("long").alias(c)
    sums = long.withColumn("print", hashed("data", behind)).select("row", "doc_id", "n_bytes", "text_sha256", "print.*")
    sums = materialize(sums.groupBy("row", "doc_id", "n_bytes", "text_sha256").agg(total("first"), total("second")), "long-text-prints")

    columns = ["doc_id", "text_sha256", *PRINT]
    prints = materialize(short.withColumn("text_sha256", F.sha2("data", 256)).select(columns).union(sums.select(columns)), "text-prints")
    repeated = materialize(prints.groupBy(*PRINT).count().where("count > 1").select(*PRINT), "repeated-prints")

    pieces = short.select(*PRINT, F.lit(0).alias("place"), "data").union(long.join(sums.select("row", "first", "second"), "row").select(*PRINT, "place", "data"))
    compared = pieces.join(repeated, [*PRINT], "left_semi").groupBy(*PRINT, "place").agg(F.min("data").alias("least"), F.max("data").alias("most"))
    differing = materialize(compared.where("least <> most").select(*PRINT).distinct().withColumn("differs", F.lit(True)), "differing-texts")

    content = F.when(F.col("differs"), F.col("text_sha256")).alias("content")
    classed = prints.join(differing, [*PRINT], "left").select("doc_id", "text_sha256", *PRINT, content)
    key = [*PRINT, "content"]
    groups = materialize(classed.groupBy(*key).agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id")).where("group_size > 1"), "equal-texts")
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"g.{c}")) for c in key]
    rows = classed.groupBy("doc_id", "text_sha256", *key).agg(F.count("*").cast("int").alias("copies")).alias("c").join(groups.alias("g"), same, "left")
    alone = F.col("group_size").isNull()
    return rows.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        "text_sha256", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).select("doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")


def duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which stored documents repeat another's text, and which one of each group stays."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))
