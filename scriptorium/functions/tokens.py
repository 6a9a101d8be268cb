"""Reading bearer tokens without verifying them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_white

JWT_SHAPE = r"^[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*$"


def base64url_text(part: Column) -> Column:
    """Decode one base64url segment to text; NULL when it is not valid base64."""
    std = F.translate(part, "-_", "+/")
    padded_len = (F.length(std) + 3) - F.pmod(F.length(std) + 3, F.lit(4))
    return F.try_to_binary(F.rpad(std, padded_len, "="), F.lit("base64")).cast("string")


def bearer_token(header: Column) -> Column:
    """The token of a ``Bearer`` header (scheme matched ignoring case), trimmed;
    NULL for other schemes and missing headers."""
    return F.when(F.lower(F.substring(header, 1, 7)) == "bearer ",
                  trim_white(F.substring(header, 8, 1 << 30)))


def jwt_claims(token: Column) -> Column:
    """The payload of a well-formed JWT (three base64url parts whose first two
    decode to JSON objects) as a string map; NULL otherwise."""
    parts = F.split(token, r"\.")
    header = F.from_json(base64url_text(parts.getItem(0)), "map<string,string>")
    payload = F.from_json(base64url_text(parts.getItem(1)), "map<string,string>")
    return F.when(token.rlike(JWT_SHAPE) & header.isNotNull(), payload)
