"""Stage message lines as files that arrive in ingestion order (test input)."""

from __future__ import annotations

from pyspark.sql import functions as F


def arrival_bounds(spark, root: str, slices: int) -> list:
    lines = spark.read.parquet(f"{root}/message_lines.parquet")
    micros = lines.select(F.unix_micros("ingested_at").alias("t"))
    qs = micros.approxQuantile("t", [i / slices for i in range(1, slices)], 0.0)
    return sorted(set(int(q) for q in qs))


def stage_slices(spark, root: str, landing: str, bounds: list, first: int, last: int) -> None:
    """Write slices first..last-1 (by ingestion time), one file each, in arrival order."""
    lines = spark.read.parquet(f"{root}/message_lines.parquet")
    t = F.unix_micros("ingested_at")
    edges = [None, *bounds, None]
    for i in range(first, last):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > F.lit(lo))
        if hi is not None:
            cond = cond & (t <= F.lit(hi))
        lines.where(cond).coalesce(1).write.parquet(f"{landing}/slice={i:04d}")
