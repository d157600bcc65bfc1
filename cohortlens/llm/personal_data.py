"""Personal data in texts: exact patterns, and identifiers learned from their contexts.

Mail addresses, IP addresses, card and phone numbers are found by pattern. They
are also the seeds of a bootstrap: the words around them are lexical patterns, and
a graph links each pattern with the identifier-like words it surrounds. In each
round a pattern is trusted by the share of known identifiers among its words, and
a word by its best pattern. Words that trusted patterns surround are identifiers
too, though no exact pattern knows their form.

Only DataFrame functions are used. The graph holds one row for each pattern and
word, and both are aggregated before they are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import materialize, read_table
from cohortlens.llm.spans import add_spans, named

# "After the last match, or not after a character that would have begun it earlier" keeps the
# leftmost matches and spares a search from every character of a long run.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A word with a digit or an at sign: what an identifier can look like.
CANDIDATE = r"(?:\G|(?<=[\x20\x09-\x0D]))[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
#: Shorter words, such as counts and years, identify nobody.
LEAST_CHARS = 6

#: The trust that a pattern needs, and how far from a word its context reaches.
TRUST, CONTEXT_CHARS = 0.8, 60
KINDS = ("email", "ip", "card", "phone")


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def is_address(ip: Column) -> Column:
    """All four parts are at most 255."""
    return F.forall(F.split(ip, r"\."), lambda part: F.lpad(F.ltrim(part, F.lit("0")), 3, "0").cast("int").between(0, 255) & (F.length(F.ltrim(part, F.lit("0"))) <= 3))


def passes_luhn(number: Column) -> Column:
    """16 to 19 digits whose check sum by Luhn is a multiple of ten."""
    reversed_digits = F.transform(F.split(F.reverse(digits(number)), ""), lambda d: F.ascii(d) - 48)
    doubled = F.transform(reversed_digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(F.when(d > 4, d * 2 - 9).otherwise(d * 2)))
    return F.length(digits(number)).between(16, 19) & (F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0)


def find_exact(docs: DataFrame) -> DataFrame:
    """Add the spans of each kind in ``KINDS`` to rows with a ``text``."""
    found = add_spans(docs, "text", "email", EMAIL)
    found = add_spans(found, "text", "ip", IP, is_address)
    found = add_spans(found, "text", "card", CARD, passes_luhn)
    return add_spans(found, "text", "phone", PHONE, lambda m: F.length(digits(m)).between(8, 15))


def trusted_share(known: Column, total: Column) -> Column:
    """The lower end of the 95 % interval (Wilson) of a share, so that few cases earn little trust."""
    z, share = 1.96, known / total
    spread = F.sqrt(share * (1 - share) / total + z * z / (4 * total * total))
    return (share + z * z / (2 * total) - z * spread) / (1 + z * z / total)


def learn_identifiers(graph: DataFrame, trust: float = TRUST) -> DataFrame:
    """Each ``word`` that a trusted pattern surrounds, from rows ``pattern, word, seed``; known identifiers are among them.

    Rounds go on until no further word is found. As scores only rise, they come to an end. Without seeds,
    or without patterns that earn enough trust, there are no words.
    """
    edges = materialize(graph.groupBy("pattern", "word").agg(F.max(F.col("seed").cast("int")).alias("seed")), "pattern-graph")
    words = edges.groupBy("word").agg(F.max("seed").cast("double").alias("known")).select("word", "known", F.col("known").alias("score"), F.lit(False).alias("learned"))
    before, count = None, 0
    while count != before:
        scored = edges.select("pattern", "word").join(words.select("word", "score"), "word")
        patterns = scored.groupBy("pattern").agg(trusted_share(F.sum("score"), F.count("*")).alias("trust")).where(F.col("trust") >= trust)
        found = edges.join(patterns, "pattern").groupBy("word").agg(F.max("trust").alias("trust"))
        words = words.select("word", "known").join(found, "word", "left")
        words = materialize(words.select("word", "known", F.greatest("known", F.coalesce("trust", F.lit(0.0))).alias("score"), F.col("trust").isNotNull().alias("learned")), "pattern-scores")
        before, count = count, words.where("learned").count()
    return words.where("learned").select("word")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key``, the spans of each kind in ``KINDS``, and those of learned identifiers as ``context``.

    ``docs`` has ``doc_id`` and ``text``. Null and empty texts have empty lists, and
    repeated rows are returned as often as they come. ``text_key`` is the XXH64 of the text,
    to join the spans with their text again. Learned identifiers overlap no exact span.
    """
    found = add_spans(find_exact(docs.select("doc_id", "text")), "text", "candidate", CANDIDATE, lambda m: F.length(m) >= LEAST_CHARS)

    def around(span: Column) -> Column:
        left = F.split(F.lower(F.substring("text", F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARS)))), r"[\x20\x09-\x0D]+")
        right = F.split(F.lower(F.substring("text", span["end"] + 2, F.lit(CONTEXT_CHARS))), r"[\x20\x09-\x0D]+")
        before, last = F.try_element_at(left, F.lit(-3)), F.try_element_at(left, F.lit(-2))
        return F.array(F.concat_ws(" ", before, last, F.lit("_")), F.concat_ws(" ", last, F.lit("_"), F.try_element_at(right, F.lit(1))))

    exact = F.concat(*KINDS)
    candidates = F.transform("candidate", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lower(s["match"]).alias("word"), around(s).alias("patterns"),
        F.exists(exact, lambda o: (o["start"] < s["end"]) & (o["end"] > s["start"])).alias("seed"),
    ))
    rows = materialize(found.select("doc_id", F.xxhash64("text").alias("text_key"), *KINDS, F.when(F.size("candidate") > 0, candidates).alias("candidates")), "personal-data")
    words = rows.select("doc_id", "text_key", F.explode("candidates").alias("c")).select("doc_id", "text_key", "c.*")
    learned = learn_identifiers(words.select(F.explode("patterns").alias("pattern"), "word", "seed"))
    new = words.where("NOT seed").join(learned, "word").groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end", F.col("word").alias("match")))).alias("context")
    )
    same = F.col("r.doc_id").eqNullSafe(F.col("n.doc_id")) & (F.col("r.text_key") == F.col("n.text_key"))
    return rows.alias("r").join(new.alias("n"), same, "left").select("r.doc_id", "r.text_key", *KINDS, F.coalesce("context", F.array().cast(new.schema["context"].dataType)).alias("context"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every character that a span covers replaced by an asterisk.

    Overlapping spans are covered once. Null texts stay null.
    """
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        first, end = F.greatest(state["at"], span["start"]), F.greatest(state["at"], span["end"])
        kept = F.substring(text, state["at"] + 1, first - state["at"])
        return F.struct(end.alias("at"), F.concat(state["parts"], F.array(kept, F.repeat(F.lit("*"), end - first))).alias("parts"))

    finish = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(order, start, step, finish)).otherwise(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by asterisks; the columns stay the same."""
    found = find_personal_data(docs).dropDuplicates(["doc_id", "text_key"])
    spans = found.select("doc_id", "text_key", F.concat(*KINDS, "context").alias("spans"))
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.xxhash64("d.text") == F.col("s.text_key"))
    joined = docs.alias("d").join(spans.alias("s"), same)
    return joined.select(*(masked(F.col("d.text"), F.col("s.spans")).alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"))
    exact = F.concat(*(named(F.col(k), k) for k in KINDS))
    return found.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS), F.sha2(F.array_join(exact, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(exact, named(F.col("context"), "context")), ",").alias("spans"),
    )
