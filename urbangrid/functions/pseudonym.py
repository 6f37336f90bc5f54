"""Salted SHA-256 pseudonyms of request numbers, compatible with the published scheme.

The hashed text is T = '_*' + S + '*_', where S is the number squared in double
precision and written as a whole decimal number. The bytes hashed are a fixed
serialisation header, T's byte length as four big-endian bytes, then T. Eight
lower-case hex characters of the digest are kept. Equal numbers give equal hashes
whatever their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Serialisation header that precedes the text in the hashed bytes (hex).
SERIAL_HEADER_HEX = "000000100000000100040009"
# Text placed before and after the squared number.
PREFIX, SUFFIX = "_*", "*_"
# Number of hex characters kept.
KEEP = 8

_TWO_63 = 9.223372036854775807e18


def whole_decimal(d: Column) -> Column:
    """Exact decimal digits of a non-negative whole double, without exponent or fraction.

    Below 2^63 the value is exact as a BIGINT. Above, the double is m * 2^e with a
    53-bit integer m, and the product is formed exactly in DECIMAL(38, 0). That holds for values
    below 2^115, which covers the squares of all numbers of 17 digits; larger ones raise an error.
    """
    e = F.greatest(F.floor(F.log2(d)) - F.lit(52), F.lit(0)).cast("int")
    m = (d / F.pow(F.lit(2.0), e)).cast("long")
    scale = F.pow(F.lit(2.0), e).cast("long").cast("decimal(38,0)")
    big = F.when(e <= 62, (m.cast("decimal(38,0)") * scale).cast("decimal(38,0)").cast("string"))
    too_large = F.when(e > 62, F.raise_error(F.lit("the number is too long for a pseudonym")).cast("string"))
    return F.when(d < F.lit(_TWO_63), d.cast("long").cast("string")).otherwise(F.coalesce(big, too_large))


def pseudonym(number, keep: int = KEEP) -> Column:
    """Pseudonym of a numeric text id; NULL when it does not read as a number."""
    c = number if isinstance(number, Column) else F.col(number)
    n = F.when(F.trim(c).rlike(r"^[0-9]+$"), F.trim(c).cast("double"))
    text = F.concat(F.lit(PREFIX), whole_decimal(n * n), F.lit(SUFFIX))
    raw = F.encode(text, "UTF-8")
    length = F.unhex(F.lpad(F.hex(F.octet_length(raw)), 8, "0"))
    payload = F.concat(F.unhex(F.lit(SERIAL_HEADER_HEX)), length, raw)
    return F.substring(F.sha2(payload, 256), 1, keep)
