"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Whole epochs of the source come first; what
is left of the budget takes documents in the order of exponential keys scaled by
their quality weight (Efraimidis and Spirakis), so a document of twice the weight
is twice as likely to come next. Keys are hashes of the ``doc_id``: reruns agree.

Only DataFrame functions are used. Rows are range-partitioned by source and key
and the words before each piece are added up first, so a source that holds most
rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.corpus import materialize, read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (3, 1, 2)
SHARE, MOST_EPOCHS = 1.5, 2.0
#: Words at which the length of a document gives it half of the full quality weight.
HALF_WEIGHT_WORDS = 50


def word_count(text: Column) -> Column:
    """Number of words parted by ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_quality(text: Column, size: Column) -> Column:
    """A quality weight from 0 to 1 by simple signs: share of words with letters, share of lines that aren't repeats, and length."""
    # A match runs from a word's first letter to its end, so that each word counts once.
    with_letters = F.regexp_count(text, F.lit(r"\p{L}" + WORD.replace("+", "*")))
    lines = F.split(text, "\n")
    return with_letters * F.size(F.array_distinct(lines)) / F.size(lines) / (size + HALF_WEIGHT_WORDS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Add ``rank`` and ``target`` to a table with one row per ``source`` and its ``source_size``.

    All sources share ``share`` times the total size by weight; none gets more than
    ``most_epochs`` times its own size, and what it can't take goes to the others by
    weight. The null source comes last in the order of names.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int")).cast("double")
    capped = ranked.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most_epochs)))
    # With the sources in the order of cap over weight, those that reach their cap come first. The level
    # of the others, words for each unit of weight, is the largest that any cut of that order gives.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    total = F.sum("source_size").over(Window.partitionBy()) * share
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (total - before) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = capped.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    return levels.select("source", "source_size", "rank", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def placed(docs: DataFrame, weight: Column | None, seed: int, *kept: Column) -> DataFrame:
    """``size, source_size, target, taken`` and the ``kept`` columns of every row of ``docs``."""
    size = word_count(F.col("text"))
    quality = plain_quality(F.col("text"), size) if weight is None else weight
    content = F.xxhash64("text")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", content), 11) + 1) / F.lit(float(2**53 + 1))
    key = F.coalesce(-F.log(uniform) / F.greatest(quality, F.lit(1e-9)), F.lit(float("inf")))
    sized = docs.select(F.struct("doc_id", *kept).alias("row"), "source", size.alias("size"), key.alias("key"), content.alias("content"))
    order = ["key", "row.doc_id", "content"]
    pieces = materialize(sized.repartitionByRange("source", *order).withColumn("piece", F.spark_partition_id()), "mixing")
    by_piece = pieces.groupBy("source", "piece").agg(F.sum("size").alias("piece_size"))
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_piece.withColumn("offset", F.coalesce(F.sum("piece_size").over(earlier), F.lit(0)))
    targets = source_targets(by_piece.groupBy("source").agg(F.sum("piece_size").alias("source_size")))
    known = offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))).select("o.source", "piece", "offset", "source_size", "target")
    joined = pieces.alias("p").join(known.alias("k"), F.col("p.source").eqNullSafe(F.col("k.source")) & (F.col("p.piece") == F.col("k.piece")))
    before = F.sum("size").over(Window.partitionBy("p.piece", "p.source").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    # A document is in the rest of the budget if at least half of its words are.
    part = F.when(before + F.col("offset") + F.col("size") / 2 <= rest, 1).otherwise(0)
    return joined.select("row", "size", "source_size", "target", ((epochs + part) * F.col("size")).cast("long").alias("taken"))


def mix(docs: DataFrame, weight: Column | None = None, seed: int = 7) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of every row of ``docs`` (``doc_id, text, source``).

    ``size`` is the number of words and ``taken`` the words that the mix takes,
    repeats counted. ``weight`` is a positive quality weight over the columns of
    ``docs``; by default it is :func:`plain_quality`. Repeated rows are
    sampled one by one, null sources form a source, empty texts take nothing, and an
    empty table gives no rows.
    """
    return placed(docs, weight, seed).select("row.doc_id", "size", "source_size", "target", "taken")


def sample_mix(docs: DataFrame, weight: Column | None = None, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken; the columns stay the same."""
    taken = placed(docs, weight, seed, F.struct("*").alias("whole")).where("taken > 0")
    times = (F.col("taken") / F.col("size")).cast("int")
    return taken.select("row.whole", F.explode(F.sequence(F.lit(1), times))).select("whole.*")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a training mix takes from each document."""
    return mix(read_table(spark, sf_dir, "documents"))
