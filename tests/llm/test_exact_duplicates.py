"""Exact duplicates against a grouping in plain Python. All texts are made up."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import exact_duplicates as duplicates

LONG = "a" * (3 * duplicates.CHUNK_BYTES) + "é"
ROWS = [
    (1, "stone"), (2, "notes"), (3, "stone"), (3, "stone"), (None, "stone"), (4, None), (5, ""), (6, LONG), (7, LONG[:-2] + "éa"), (8, LONG),
    (9, "Stone"), (10, "stone "), (11, "x" * duplicates.CHUNK_BYTES), (12, "x" * duplicates.CHUNK_BYTES), (13, "x" * (duplicates.CHUNK_BYTES + 1)), (None, "alone"),
]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    found = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is not None, i or 0), reverse=True)
        found += [(i, ids[0], len(ids), n == 0, hashlib.sha256(text.encode()).hexdigest()) for n, i in enumerate(ids)]
    return sorted(found, key=str)


@pytest.mark.parametrize("bases", [duplicates.BASES, (1, 1)], ids=["strong", "colliding"])
def test_equal_texts_are_one_group(spark, bases):
    """With 1 as base, all texts with the same bytes in any order share a fingerprint."""
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("n_bytes", F.lit("clashes")).repartition(5)
    assert sorted((tuple(r) for r in duplicates.exact_duplicates(docs, bases).collect()), key=str) == expected(ROWS)


def test_no_documents(spark):
    assert duplicates.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_documents(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in duplicates.duplicate_report(spark, sf0001).collect()), key=str) == expected(rows)
