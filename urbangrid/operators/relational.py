"""Relational building blocks with the null semantics the jobs rely on.

Keys and whole rows compare null-safely (NULL matches NULL), as the reconciliation and
validation steps require; plain equality would report false differences.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_safe(a: DataFrame, b: DataFrame, cols: list[str], prefix: str) -> tuple[DataFrame, Column]:
    b2 = b.select(*[F.col(c).alias(f"{prefix}{c}") for c in b.columns])
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(b2[f"{prefix}{c}"]) for c in cols])
    return b2, cond


def shared_columns(a: DataFrame, b: DataFrame) -> list[str]:
    return [c for c in a.columns if c in b.columns]


def natural_left_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Left join on every shared column name, NULL matching NULL; b's other columns appended."""
    cols = shared_columns(a, b)
    b2, cond = _null_safe(a, b, cols, "__r_")
    extra = [F.col(f"__r_{c}").alias(c) for c in b.columns if c not in cols]
    return a.join(b2, cond, "left").select(*[a[c] for c in a.columns], *extra)


def snake_case_names(names: list[str | None]) -> list[str]:
    """Unique snake_case names, from left to right.

    Accents are dropped, a capital after a lower-case letter starts a new word, and every run
    of other characters becomes one underscore. A name without letters or digits is 'x', one
    that starts with a digit gets an 'x' in front, and a taken name gets the first free number.
    """
    out, taken, following = [], set(), {}
    for n in names:
        s = "".join(c for c in unicodedata.normalize("NFD", n or "") if not unicodedata.combining(c))
        s = re.sub(r"([a-z])([A-Z])", r"\1_\2", s).lower()
        s = re.sub(r"[^a-z0-9]+", "_", s).strip("_") or "x"
        if s[0].isdigit():
            s = "x" + s
        name = s
        while name in taken:
            following[s] = following.get(s, 1) + 1
            name = f"{s}_{following[s]}"
        taken.add(name)
        out.append(name)
    return out
