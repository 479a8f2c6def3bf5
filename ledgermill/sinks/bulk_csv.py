"""CSV for SQL bulk loading: comma-delimited, LF line endings, double quotes, backslash escapes, UTF-8, no header.

Records are built with SQL expressions because Spark's CSV writer does not escape backslashes in unquoted fields
and formats ten million as 1.0E7. A bulk loader may misparse either.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    StructType,
)

from ledgermill import storage
from ledgermill.functions.text import literal, quoted

# Enough optional decimal places to format the smallest double without scientific notation.
_DECIMAL_FORMAT = "0." + "#" * 340


def _csv_field_sql(field: StructField) -> str:
    column = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        # Fast path: nearly all amounts are integers, which are much cheaper to format.
        is_integer = f"abs({column}) < 1e15D AND {column} = rint({column})"
        return f"if({is_integer}, string(bigint({column})), format_number({column}, '{_DECIMAL_FORMAT}'))"
    if isinstance(field.dataType, NumericType):
        return f"string({column})"
    return rf"""concat('"', replace(replace(string({column}), '\\', '\\\\'), '"', '\\"'), '"')"""


def write_bulk_csv(df: DataFrame, path: str, null_text: str = "") -> None:
    """Write all columns in schema order, overwriting any previous export.

    Strings are always quoted, so the unquoted ``null_text`` cannot collide with one. MySQL expects ``\\N`` for null.
    """
    fields_sql = ", ".join(_csv_field_sql(field) for field in df.schema)
    records_df = df.selectExpr(
        f"array_join(array({fields_sql}), ',', {literal(null_text)})"
    )
    with storage.replacing(df.sparkSession, path) as target_path:
        records_df.write.text(target_path, lineSep="\n")


def read_bulk_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export that was written with the default null marker."""
    return spark.read.csv(
        path,
        schema=schema,
        escape="\\",
        lineSep="\n",
        multiLine=True,
        mode="FAILFAST",
        # Unquoted empty fields are always null. A unique sentinel prevents "" from also being parsed as null.
        nullValue=uuid.uuid4().hex,
    )
