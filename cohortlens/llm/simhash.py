"""SimHash near-duplicates: 64-bit fingerprints linked within a few bits by Golay-code keys.

A fingerprint is cut into three segments, each read as a word of the perfect
[23,12] Golay code. Every word lies within 3 bits of one codeword, and one that
lies 3 bits away has five more codewords 4 bits away. Two words that differ in
one bit therefore share the nearest codeword of the one with the near codewords
of the other, and two that differ in two bits share a near codeword. With at most
four bits of difference in all, either two segments differ in at most one bit
each, or two differ in two bits and the third in none. Both cases give keys that
the two fingerprints share; fingerprints that meet under a key are then compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.corpus import materialize, read_table
from cohortlens.llm.shingles import shingle_hashes, words_of

MAX_DISTANCE = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GOLAY_POLYNOMIAL = 0b101011100011
#: Key bins counted to find hot keys, and the rows of one key compared in one block.
BINS, BLOCK = 1 << 16, 4096


def fingerprint(hashes: np.ndarray) -> int:
    """Bit i is set if it is set in more than half of the hashes; no hashes give zero."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = np.ascontiguousarray(hashes[start : start + (1 << 16)])
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of a text's word shingles as a long; null and empty texts have zero."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(shingle_hashes(words_of(t.as_py()), shingle_words)) for t in batch], pa.int64())

    return simhash(text)


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """The parity of each 12-bit message, and the message changes to the near codewords of each syndrome.

    The first change leads to the nearest codeword; where there are no others, it is repeated.
    """
    messages = np.arange(1 << 12, dtype=np.int64)
    rest = messages << 11
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    near: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(MAX_DISTANCE + 1):
        for places in combinations(range(23), weight):
            error = sum(1 << p for p in places)
            near[int(rest[error >> 11] ^ (error & 2047))].append(error >> 11)
    return rest, np.array([(x * 6)[:6] if len(x) == 1 else x for x in near], np.int64)


def block_keys(prints: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints and the index of the fingerprint of each key.

    Two fingerprints within ``MAX_DISTANCE`` bits share at least one key.
    """
    parity, changes = tables
    prints = prints.view(np.uint64)
    parts = [(prints >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    near = [(x >> 11)[:, None] ^ changes[parity[x >> 11] ^ (x & 2047)] for x in parts]
    keys = []
    for i, j in ((0, 1), (1, 2), (2, 0)):
        kind = np.int64(i) << 36
        keys.append(kind | near[i][:, :1] << 12 | near[j])
        keys.append(kind | near[i] << 12 | near[j][:, :1])
        keys.append(kind + (np.int64(3) << 36) | parts[i][:, None] << 12 | near[j])
    rows = np.sort(np.concatenate(keys, axis=1), axis=1)
    new = np.ones(rows.shape, bool)
    new[:, 1:] = rows[:, 1:] != rows[:, :-1]
    return rows[new], np.nonzero(new)[0]


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same nodes: each node to the smallest one it is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    low = np.arange(len(nodes))
    while True:
        new = low.copy()
        np.minimum.at(new, low[x], low[y])
        np.minimum.at(new, low[y], low[x])
        new = new[new]
        if (new == low).all():
            break
        low = new
    other = low != np.arange(len(nodes))
    return nodes[other], nodes[low[other]]


def links_within(groups: np.ndarray, prints: np.ndarray, nodes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of one group whose fingerprints differ in at most ``distance`` bits, as a forest.

    Rows are sorted by group. Step d compares each row with the one d places
    further, in those groups that are long enough.
    """
    starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])) if len(groups) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(groups)))
    left = np.repeat(starts + sizes, sizes) - np.arange(len(groups)) - 1  # rows of the group behind each row
    rows, step, held = np.flatnonzero(left > 0), 1, 0
    found_a, found_b = [], []
    while len(rows):
        close = np.bitwise_count((prints[rows] ^ prints[rows + step]).view(np.uint64)) <= distance
        found_a.append(nodes[rows[close]])
        found_b.append(nodes[rows[close] + step])
        held += int(close.sum())
        if held > 2_000_000:
            a, b = forest(np.concatenate(found_a), np.concatenate(found_b))
            found_a, found_b, held = [a], [b], 0
        step += 1
        rows = rows[left[rows] >= step]
    return forest(np.concatenate(found_a), np.concatenate(found_b)) if found_a else (nodes[:0], nodes[:0])


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all nodes whose fingerprints differ in at most ``distance`` bits.

    ``prints`` has long columns ``fingerprint``, each value once, and ``node``. Not
    every close pair has a row, but connected nodes stay connected. Keys that hold far more
    rows than others are split into blocks, and every two blocks of a key meet in a task of their own.
    """
    if distance > MAX_DISTANCE:
        raise ValueError(f"the keys find differences of up to {MAX_DISTANCE} bits")
    spark, tables = prints.sparkSession, golay_tables()

    def keyed(batches: Iterator[pa.RecordBatch], hot: dict[int, int] | None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, nodes = (batch.column(i).to_numpy() for i in range(2))
            keys, rows = block_keys(values, tables)
            bins = (keys * np.int64(0x9E3779B97F4A7C1)) >> np.int64(40) & np.int64(BINS - 1)
            if hot is None:
                found, counts = np.unique(bins, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["bin", "rows"])
                continue
            blocks = np.ones(BINS, np.int64)
            blocks[list(hot)] = list(hot.values())
            count = blocks[bins]
            own = (values[rows].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % count
            each = np.repeat(np.arange(len(keys)), count)
            other = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
            cells = np.minimum(own[each], other) << 24 | np.maximum(own[each], other)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[each]), pa.array(cells), pa.array(values[rows[each]]), pa.array(nodes[rows[each]])], ["key", "cell", "fingerprint", "node"]
            )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[b.column(i).to_numpy() for i in range(4)] for b in batches if b.num_rows]
        if parts:
            keys, cells, values, nodes = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort((cells, keys))
            keys, cells, values, nodes = keys[order], cells[order], values[order], nodes[order]
            groups = np.cumsum(np.concatenate([[0], (keys[1:] != keys[:-1]) | (cells[1:] != cells[:-1])]))
            a, b = links_within(groups, values, nodes, distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    source = prints.where("node IS NOT NULL").select("fingerprint", "node")
    bins = source.mapInArrow(lambda x: keyed(x, None), "bin long, rows long").groupBy("bin").agg(F.sum("rows").alias("rows"))
    mean = (bins.agg(F.sum("rows")).first()[0] or 0) / BINS
    hot = {r.bin: -(-r.rows // BLOCK) for r in bins.where(F.col("rows") > max(BLOCK, 8 * mean)).collect()}
    return (
        source.mapInArrow(lambda x: keyed(x, hot), "key long, cell long, fingerprint long, node long")
        .repartition(F.col("key"), F.col("cell"))
        .mapInArrow(linked, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and a
    component holds all that links reach; its id is its smallest ``doc_id``. Null texts
    count as empty. Copies share a fingerprint and are compared once. Repeated rows are
    returned as often as they come; an empty table gives no rows.
    """
    prints = materialize(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    found = connected_components(near_links(distinct, distance))
    named = distinct.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each near-duplicate component, that of its smallest ``doc_id``; the columns stay the same.

    Repeats of a row go too. A row without an id is told from others by its text.
    """
    keyed = docs.withColumn("__key", F.coalesce("doc_id", F.xxhash64("text")))
    found = near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text"), shingle_words, distance)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("__key")).distinct()
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate component of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
