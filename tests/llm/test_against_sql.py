"""Compare query results with DuckDB on a regular sample and on the smallest one plus near-duplicates and edge cases."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgermill.llm import queries, queries_sql
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    rng = np.random.default_rng(0)
    clustered = [
        (centroid + rng.normal(0, 0.14, 64)).tolist()
        for centroid in rng.normal(size=(20, 64))
        for _ in range(8)
    ]
    vectors = [
        *clustered,
        clustered[0],
        clustered[0],
        None,
        [0.0] * 64,
        [None] * 64,
        [np.nan] * 64,
    ]
    extra_rows = {
        "documents": [
            {"doc_id": 5000 + i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS * 3)
        ],
        "embeddings": [
            {"vec_id": 5000 + i, "embedding": v, "label": i % 2}
            for i, v in enumerate(vectors)
        ],
        "benchmark": [
            {"item_id": 5000 + i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
    }
    for name, rows in extra_rows.items():
        sample = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        extended = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(extended, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("tables", ["folder", "sample_dir"])
@pytest.mark.parametrize(
    "name",
    [name.lower() for name in vars(queries_sql) if name.isupper() and name[0] != "_"],
)
def test_query_matches_reference_sql(spark, name, tables, request):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper()))
        result_df = getattr(queries, name)(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
