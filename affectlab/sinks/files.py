"""File sinks: headerless CSV and JSON Lines documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from affectlab.runtime import claim_new_folder

# How a null value is spelled in CSV output, so that it differs from an empty string.
NULL_MARK = "\\N"


def write_csv(df: DataFrame, folder: str, single_file: bool = True) -> None:
    """Write ``df`` as headerless CSV into ``folder``, replacing what the folder held.

    Only a folder created by this run can be replaced: a new folder is claimed on first
    write and may be rewritten later in the same run; an existing folder that this run
    did not create is refused rather than deleted.

    With ``single_file`` the rows are first computed in parallel and then gathered by a
    shuffle into one writing task (``repartition(1)``, not ``coalesce(1)``, so the
    upstream work keeps its parallelism). Values with commas, quotes or line breaks are
    quoted and escaped so that they survive a read back; null is written as ``\\N`` so
    that it stays distinct from the empty string (written ``""``).
    """
    if not claim_new_folder(df.sparkSession, folder):
        raise FileExistsError(f"{folder} exists and was not created by this run; write to a new folder")
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", "false")
        .option("escape", '"')
        .option("nullValue", NULL_MARK)
        .csv(folder)
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("escape", '"')
        .option("nullValue", NULL_MARK)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(folder)
    )


def write_documents(df: DataFrame, folder: str, compression: str | None = None) -> None:
    """One JSON document per row (JSON Lines), written by the executors."""
    df.write.mode("errorifexists").json(folder, compression=compression)


def read_documents(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(folder)
