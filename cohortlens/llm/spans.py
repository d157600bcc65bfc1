"""Find the places of pattern matches with Spark's own functions.

A span is ``struct<start: int, end: int, match: string>`` in characters, with an
exclusive end. Matches are the leftmost ones that don't overlap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start: int, end: int, match: string>>"


def add_spans(df: DataFrame, text: str, into: str, pattern: str, keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """Add the spans of ``pattern`` in column ``text`` as column ``into``; null texts have none.

    ``keep`` drops matches after they are found; what it drops isn't searched again.
    Places follow from the lengths of the matches and of the pieces between them.
    """
    found, pieces = f"{into}__matches", f"{into}__pieces"
    empty = F.array().cast(SPANS)
    df = df.withColumn(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    df = df.withColumn(pieces, F.when(F.size(found) > 0, F.split(text, pattern, -1)))
    parts = F.zip_with(found, F.slice(pieces, F.lit(1), F.size(found)), lambda m, p: F.struct(F.length(p).alias("gap"), F.length(m).alias("size"), m.alias("match")))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["size"]
        longer = F.array_append(state["spans"], F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match")))
        return F.struct(end.alias("at"), longer.alias("spans") if keep is None else F.when(keep(part["match"]), longer).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda state: state["spans"])
    return df.withColumn(into, F.when(F.size(found) > 0, spans).otherwise(empty)).drop(found, pieces)


def named(spans: Column, kind: str) -> Column:
    """Spans as ``kind:start:end`` texts."""
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))


def apart_from(spans: Column, others: Column) -> Column:
    """Those spans that overlap none of the others."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (o["end"] > s["start"])))
