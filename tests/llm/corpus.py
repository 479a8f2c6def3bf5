"""Small synthetic test corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka lo mi tu ra ne".split(),
    "bb": "sch ein ung ßt är pf".split(),
    "cc": "да не по ко ры ст".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "1234 ... ?",
    "x",
    "One Word",
    "nul\x00inside and  two  spaces \n\n after",
    "it's we'll 'tis don't'' l'été",
    "no\u00a0break \u00a0 and\u3000wide \u2003 spaces\x85\x1c é e\u0301 a\u0308x ΟΔΟΣ İ",
    "梦里花落知多少 \U0001fae0\U0001f600 <|endoftext|> <s> </s>",
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate seeded random text from words of one to four syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str,
    conflicting_columns: str = "",
) -> DataFrame:
    """Create a DataFrame with three partitions, adding a string column for each name in ``conflicting_columns``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.repartition(3).withColumns(
        {name: F.lit("clash") for name in conflicting_columns.split()}
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], conflicting_columns: str = ""
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, rows, "doc_id long, text string", conflicting_columns)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows for the edge-case texts, plus a very long text, a duplicate row and a row with a null ID."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 60_000), generate_text(2, 30)], first_id
        )
    )
    return [*rows, rows[-1], (None, generate_text(3, 20))]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
