"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_root
from ..sources.sinks import stage


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written once to the session's shared folder and read back, so
    that later jobs and recomputations start from the files."""
    return stage(df, f"{output_root(df.sparkSession)}/llm", name, compression)


def held_out(doc_id: Column) -> Column:
    """Whether a labelled row is kept back for measuring accuracy: a fixed
    quarter of the ids, chosen by their CRC-32.  A null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
