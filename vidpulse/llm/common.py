"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vidpulse.session import fresh_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A word: a run of ASCII letters a-z, digits and any non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that lengths and offsets never change."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; no words for a null text."""
    return F.regexp_extract_all(ascii_lower(text_or_empty(text)), F.lit(WORD), F.lit(0))


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and written to a new table in the session's shared folder.

    Later steps read the table, so a lost executor never repeats more than one step, plans stay
    short in loops, and Spark knows the size of what it joins."""
    path = fresh_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(docs: DataFrame, text: str, added: str,
              work: Callable[[list[str]], Iterator[tuple[list[int], list[list]]]]) -> DataFrame:
    """The columns of ``docs`` but for ``text``, and those that ``work`` makes of the texts.

    ``added`` declares the new columns. ``work`` gets many texts, a null text as an empty one, and
    yields groups of them: their numbers and, for each new column, their values. All other columns
    pass through unchanged, whatever their types; those named like a new one are left out."""
    new = StructType.fromDDL(added)
    taken = {text.lower(), *(name.lower() for name in new.names)}
    at = [i for i, name in enumerate(docs.columns) if name.lower() not in taken]
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    place = next(i for i, name in enumerate(docs.columns) if name.lower() == text.lower())
    rows = plain.select(text_or_empty(F.col(f"c{place}")).alias("_text"), *(f"c{i}" for i in at))
    schema = StructType([*rows.schema.fields[1:], *new.fields])
    types = [field.type for field in to_arrow_schema(new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for numbers, columns in work(batch.column(0).to_pylist()):
                same = batch.take(pa.array(numbers, pa.int64())).columns[1:]
                yield pa.RecordBatch.from_arrays([*same, *map(pa.array, columns, types)], names=schema.names)

    return rows.mapInArrow(run, schema).toDF(*(docs.columns[i] for i in at), *new.names)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
