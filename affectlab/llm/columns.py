"""Adding computed columns to a DataFrame from Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from affectlab.llm.words import text_slices
from affectlab.runtime import new_run_dir

# Text turned into arrays at once; it bounds the memory of a task.
SLICE_BYTES = 1 << 20


def append_columns(
    df: DataFrame, column: str, added: str, compute: Callable[[list[bytes], pa.RecordBatch], list[pa.Array]]
) -> DataFrame:
    """Add the columns of the schema string ``added``, computed from the texts of ``column``.

    ``compute`` gets the texts of a few rows as UTF-8 (null: empty) and those rows, and returns one
    array per added column. All other columns stay; one that has an added column's name (in any
    case) is replaced. An empty table gives an empty table.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [i for i, f in enumerate(df.schema) if f.name.lower() not in taken]
    schema = StructType([df.schema[i] for i in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, column, SLICE_BYTES):
                arrays = [rows.column(i) for i in kept] + compute(texts, rows)
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(run, schema)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The given names, each with as many underscores behind it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    longest = max(map(len, taken), default=0)
    return [n if n.lower() not in taken else n.ljust(longest + 1, "_") for n in names]


def documents(spark, root: str) -> DataFrame:
    """The ``documents`` table below a data folder."""
    return spark.read.parquet(f"{root}/documents.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Later steps start from the table, also when an executor is lost.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
