"""Label shortening for summaries and charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substring replacements applied in order to directorate labels of the cell map.
MAP_LABEL_REPLACEMENTS = (("AND", "&"), ("MANAGEMENT", "MAN"))
# Substring replacements applied in order to directorate labels of the duration chart.
CHART_LABEL_REPLACEMENTS = (("COMMUNITY SERVICES AND HEALTH", "COMM SERV & HEALTH"), ("MANAGEMENT", "MAN"))


def replace_all(col, pairs) -> Column:
    """Apply literal substring replacements in order (they match inside words too)."""
    c = col if isinstance(col, Column) else F.col(col)
    for old, new in pairs:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c
