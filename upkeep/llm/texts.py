"""Helpers that the text operators share."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from upkeep.session import new_folder


def utf8(column: str = "text") -> Column:
    """The text's UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def bucket(column: str, parts: int) -> Column:
    """crc32 of the id's text modulo `parts`; a null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % parts


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new shared folder and read it back, so that lost executors cost no recomputation."""
    folder = new_folder(spark, label)
    df.write.option("compression", "zstd").parquet(folder)
    table = spark.read.schema(df.schema).parquet(folder)
    table.stored_in = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that `stored` wrote in this run.  Nothing may read them any more."""
    for table in tables:
        session = table.sparkSession
        folder = session._jvm.org.apache.hadoop.fs.Path(table.stored_in)
        folder.getFileSystem(session._jsc.hadoopConfiguration()).delete(folder, True)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores appended until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_numbers() -> Iterator[int]:
    """Numbers for the rows of the running task that no row of another partition gets."""
    task = TaskContext.get()
    first = (task.partitionId() if task else 0) << 40
    return iter(range(first, first + (1 << 40)))


def record_batch(schema: pa.Schema, columns: Iterable) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The batches cut into smaller ones, for work that needs several arrays as long as all their texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def parts_for(rows: int, per_part: int, least: int) -> int:
    return max(1, least, math.ceil(rows / per_part))


def annotated(docs: DataFrame, name: str, kind: str, results: pa.StructType, make: Callable[[list[bytes]], Iterable]) -> DataFrame:
    """`docs` with all its columns and a new one, made from the UTF-8 bytes of each batch of texts (null: empty).

    `kind` and `results` give the new column's type to Spark and Arrow; `make` returns one tuple for each text.
    """
    text = free_name(docs, "utf8_text")
    columns = docs.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = list(zip(*make(batch[text].to_pylist())))
            found = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(made, results)], fields=list(results))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), found], [*columns, name])

    schema = StructType([*docs.schema.fields, *StructType.fromDDL(f"`{name}` {kind}").fields])
    return docs.withColumn(text, utf8()).mapInArrow(add, schema)
