"""Small building blocks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# SQL spelling of the Unicode white-space trim used by the domain rules.
WHITE_SQL = r"[\t\n\x0B\f\r \x{85}\p{Z}]"


def sql_trim(expr: str) -> str:
    """SQL text that trims Unicode white space from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITE_SQL}+|{WHITE_SQL}+$', '', 'g')"


def live_quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quotes").where(~F.col("is_deleted"))
