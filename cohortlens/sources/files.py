"""File sinks: overwrite-mode table writes and the CSV layout used for BI import.

CSV output has a header row with the column names in order, no index column,
null as an empty field, empty text as ``""``, dates as ``yyyy-MM-dd`` and doubles as
plain decimals (never ``1.0E-4``). Spaces, quotes and line breaks in texts stay. A double is
written in its shortest decimal form, so reading it back gives the same value.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


CSV_OPTIONS = {
    "header": True,
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
#: The most rows of a CSV file. One task reads a whole file, as texts may hold line breaks.
CSV_FILE_ROWS = 250_000
#: Zone-less times are written to the microsecond.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
#: What the reader takes an empty field for. It differs from "", so that quoted empty text isn't null.
NULL_MARK = "\0null"


def plain_decimal(c: Column) -> Column:
    """Text of a double without exponent: ``0.0313``, ``1``, ``-0.5``; every digit of its shortest form is kept."""
    text = F.regexp_replace(c.cast("string"), r"\.0(?=E|$)", "")
    sign, exponent = F.when(text.startswith("-"), "-").otherwise(""), F.regexp_extract(text, r"E(-?\d+)$", 1)
    digits, shift = F.regexp_replace(text, r"E.*$|[-.]", ""), F.when(exponent != "", exponent).otherwise("0").cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -shift - 1), digits)
    whole = F.rpad(digits, F.greatest(shift + 1, F.length(digits)), "0")
    rest = F.substring(whole, shift + 2, F.length(whole))
    large = F.concat(sign, F.substring(whole, F.lit(1), shift + 1), F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(""))
    return F.when(exponent == "", text).when(shift < 0, small).otherwise(large)


def csv_ready(df: DataFrame) -> DataFrame:
    """Doubles as plain decimal text; everything else as is."""
    return df.select(
        *[
            plain_decimal(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` to ``path``, replacing the table that was there. Large CSV tables get many files."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        csv_ready(df).write.mode("overwrite").option("maxRecordsPerFile", CSV_FILE_ROWS).options(**CSV_OPTIONS, timestampNTZFormat=TIME_FORMAT, nullValue="", emptyValue='""').csv(path)
        return
    writer.format(fmt).save(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table in the layout of :func:`write_table` with its declared schema.

    CSV texts may hold line breaks, so a CSV file is read by one task: large exports
    should come in many files. A value that its type can't hold fails the query.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS, nullValue=NULL_MARK, emptyValue="", multiLine=True, mode="FAILFAST").csv(path)
    return reader.format(fmt).load(path)


def run_concurrently(writes: list[Callable[[], None]]) -> None:
    """Run independent writes as concurrent Spark jobs, so small jobs share the executors.

    Every write runs to its end; the first failure is raised after all finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        futures = [pool.submit(w) for w in writes]
        for future in futures:
            future.result()
