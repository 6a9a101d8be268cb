"""String expressions with the semantics the domain rules need.

Spark's ``trim`` strips only the space character and ``length`` counts code
points; the domain trims every Unicode white-space character and measures
limits in UTF-16 code units.  These helpers stay JVM-side built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: tab, line feed, vertical tab, form feed, carriage return,
# space, next line (U+0085) and every space, line or paragraph separator (Z*).
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r \x{85}\p{Z}]"
_EDGES = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(col(c), _EDGES, "")


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only strings."""
    return col(c).isNull() | (trim_white(c) == "")


def trimmed_or_null(c: Column | str) -> Column:
    """The trimmed value, NULL when blank."""
    return F.when(~is_blank(c), trim_white(c))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count twice."""
    return (F.octet_length(F.encode(col(c), "UTF-16LE")) / 2).cast("int")


def length_without_trailing_spaces(c: Column | str) -> Column:
    """Character count ignoring trailing spaces (the SQL ``LEN`` convention)."""
    return F.length(F.rtrim(col(c)))
