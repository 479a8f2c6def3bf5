"""Text normalization, and quoting helpers for wide projections written as SQL."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """Quote a string as a SQL literal. Braces are also escaped to prevent Spark's ``${name}`` substitution."""
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", value) + "'"


def normalize_text(text: Column | str) -> Column:
    """Lowercase a name or address, then collapse and trim whitespace. Return null if the result is empty."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), F.lit(""))
