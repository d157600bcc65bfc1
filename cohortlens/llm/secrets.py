"""Secrets in texts: exact patterns, and random strings told from identifiers by two Markov models.

Both models give the probability of each character after the one before it. One is
trained on random strings, the other on ordinary identifiers; a long word whose
log-likelihood ratio is high enough is a secret, though no pattern knows its form.

Only DataFrame functions are used. What the driver gathers is one count for each
label and pair of characters, however large the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import product
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import materialize, read_table
from cohortlens.llm.personal_data import masked
from cohortlens.llm.spans import add_spans, apart_from, named

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Words long enough to be judged by their characters alone.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
NO_WORD = r"[^A-Za-z0-9+/_=-]+"
LONG_ASSIGN = ASSIGN.replace("]+)", "]{12,})")
KINDS = ("assign", "access", "hex")

CHARACTERS = 128
#: What random strings are written in: hex, base 36, base 62 and both forms of base 64.
ALPHABETS = (
    digits + "abcdef", digits + "ABCDEF", digits + ascii_lowercase, digits + ascii_uppercase,
    *(digits + ascii_lowercase + ascii_uppercase + more for more in ("", "+/", "-_")),
)
#: Pairs that each alphabet adds to the random model, so many that the half times don't matter.
RANDOM_PAIRS = 1e6
#: Log-likelihood ratio of a secret: about one word in a million is one.
LEAST_RATIO = math.log(1e6)


def count_pairs(samples: DataFrame) -> dict[tuple[bool, int], float]:
    """How often each pair of ASCII characters comes in random and in ordinary strings, from rows ``text, random, times``."""
    chars = F.split("text", "")
    pairs = F.zip_with(F.slice(chars, F.lit(1), F.greatest(F.size(chars) - 1, F.lit(0))), F.slice(chars, F.lit(2), F.size(chars)), lambda a, b: F.ascii(a) * CHARACTERS + F.ascii(b))
    counted = samples.where("text IS NOT NULL AND random IS NOT NULL").select("random", "times", F.explode(pairs).alias("pair")).where(F.col("pair") < CHARACTERS**2).groupBy("random", "pair").agg(F.sum("times").alias("times"))
    return {(r.random, r.pair): r.times for r in counted.collect()}


def random_pairs() -> dict[tuple[bool, int], float]:
    """The pairs expected in random strings, with as many characters from each of ``ALPHABETS``."""
    counts = Counter()
    for alphabet in ALPHABETS:
        for first, second in product(alphabet, repeat=2):
            counts[True, ord(first) * CHARACTERS + ord(second)] += RANDOM_PAIRS / len(alphabet) ** 2
    return counts


def ordinary_words(docs: DataFrame) -> DataFrame:
    """Every word of ``text`` that no exact pattern finds a secret in, with its number of ``times``."""
    words = F.explode(F.split(F.regexp_replace("text", LONG_ASSIGN, " "), NO_WORD))
    return docs.select(words.alias("text")).groupBy("text").agg(F.count("*").alias("times")).where(~F.col("text").rlike(f"{ACCESS}|{HEX}"))


def pair_ratios(counts: dict[tuple[bool, int], float]) -> list[float]:
    """Log-likelihood ratio of each pair of ASCII characters, from its counts in random and in ordinary strings.

    Every pair counts half a time more than it was seen, so a model without samples is uniform.
    """
    out = [0.0] * CHARACTERS**2
    for first in range(CHARACTERS):
        row = range(first * CHARACTERS, (first + 1) * CHARACTERS)
        total = {label: sum(counts.get((label, p), 0) + 0.5 for p in row) for label in (True, False)}
        for p in row:
            yes, no = ((counts.get((label, p), 0) + 0.5) / total[label] for label in (True, False))
            out[p] = math.log(yes / no)
    return out


def likelihood_ratio(word: Column, ratios: list[float]) -> Column:
    """How much likelier a word is as a random string, in nats."""
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in ratios)), ",").cast("array<double>")
    codes = F.transform(F.split(word, ""), lambda c: F.ascii(c))
    steps = F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: F.coalesce(F.try_element_at(table, a * CHARACTERS + b + 1), F.lit(0.0)))
    return F.aggregate(steps, F.lit(0.0), lambda total, x: total + x)


def with_exact(docs: DataFrame) -> DataFrame:
    """Add the spans of each kind in ``KINDS``, and those of words that may be random strings as ``word``."""
    found = add_spans(docs, "text", "assign", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 12)
    found = add_spans(add_spans(found, "text", "access", ACCESS), "text", "hex", HEX)
    return add_spans(found, "text", "word", CANDIDATE)


def random_spans(docs: DataFrame, samples: DataFrame | None, least_ratio: float) -> Column:
    """The spans in ``word`` that are likelier as random strings and overlap no exact span."""
    if samples is None:
        counts = random_pairs() | count_pairs(ordinary_words(docs).withColumn("random", F.lit(False)))
    else:
        counts = count_pairs(samples.withColumn("times", F.lit(1)))
    ratios = pair_ratios(counts)
    return F.filter(apart_from(F.col("word"), F.concat(*KINDS)), lambda s: likelihood_ratio(s["match"], ratios) >= least_ratio)


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``doc_id``, the spans of each kind in ``KINDS``, and those of other random strings as ``random``.

    ``samples`` (``text, random``) trains the models. By default all words of ``docs`` without
    an exact secret train the ordinary one, and the other expects random strings of every
    usual alphabet. Null and empty texts have empty lists. Spans in ``random`` overlap no exact span.
    """
    rows = materialize(with_exact(docs.select("doc_id", "text")).drop("text"), "secrets")
    return rows.select("doc_id", *KINDS, random_spans(docs, samples, least_ratio).alias("random"))


def mask_secrets(docs: DataFrame, samples: DataFrame | None = None, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``docs`` with all secrets in ``text`` replaced by asterisks; the columns stay the same and null texts stay null."""
    found = with_exact(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), "text"))
    hidden = masked(F.col("text"), F.concat(*KINDS, random_spans(docs, samples, least_ratio)))
    return found.select(*((hidden if c == "text" else F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))

    def placed(spans: str, order: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("kind"), s["end"].alias("end")))

    def ordered(*kinds: str) -> Column:
        names = F.array(*map(F.lit, kinds))
        texts = F.transform(F.array_sort(F.concat(*(placed(k, i) for i, k in enumerate(kinds)))), lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(texts, ",")

    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS), F.sha2(ordered(*KINDS), 256).alias("base_sha256"), ordered(*KINDS, "random").alias("spans"))
