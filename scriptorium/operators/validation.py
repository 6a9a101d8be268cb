"""Ordered rule checks: the first failing rule names the error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """The code of the first rule whose test is true, NULL when none is.
    Each test should be NULL-safe (true means the row fails the rule)."""
    out = None
    for code, failed in rules:
        out = F.when(failed, F.lit(code)) if out is None else out.when(failed, F.lit(code))
    return out
