"""Reading corpus tables, scratch tables on shared storage, and batching helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans.workspace import shared_root


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One stored table of a dataset folder."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Cuts the lineage, so a lost executor costs a reread and not a recomputation,
    and later stages see one fixed copy of the rows.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/cohortlens/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def byte_sizes(texts: pa.Array) -> list[int]:
    """The length of each text in bytes; nulls have none."""
    return pc.binary_length(texts).fill_null(0).to_pylist()


def spans_of(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Split consecutive items into runs ``(start, end)`` of about ``limit`` total size.

    Every run holds at least one item, so an item above the limit stands alone.
    """
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if len(sizes) > start:
        yield start, len(sizes)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] .. starts[i] + lengths[i] - 1`` of every i, one after another."""
    lengths = np.asarray(lengths, np.int64)
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(np.asarray(starts, np.int64) - before, lengths)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def by_bucket(buckets: np.ndarray, columns: Sequence[np.ndarray], pack: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> Iterator[list]:
    """Pack the values of each bucket: ``[bucket, bytes of each column]``, with the rows in their order.

    A shuffle then moves a few long binaries and not one row for each value.
    """
    if not len(buckets):
        return
    order = np.argsort(buckets, kind="stable")
    buckets, columns = buckets[order], [c[order] for c in columns]
    starts = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
    for start, end in zip(starts.tolist(), np.append(starts[1:], len(buckets)).tolist(), strict=True):
        yield [int(buckets[start]), *(pack(c[start:end]) for c in columns)]
