"""Helpers for naming, cleaning and scaling account amount columns.

Staging stores account FL as ``amt_fl``, in currency units. Published tables store it as ``_FL``, in
thousands; the underscore stops codes such as AS, BY and DO from colliding with SQL keywords.

The expressions are SQL strings because they are applied to a hundred columns at a time, and one
``selectExpr`` is much faster to build than the equivalent Column expression trees.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgermill.functions.text import quoted

STAGED_PREFIX = "amt_"

# Approximate number of amount expressions that fit in one generated method within the JVM's JIT size limit.
_MAX_FUSED_AMOUNTS = 20

# A decimal number with optional sign, decimal point and exponent.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def staged_name(key: str) -> str:
    """Return the staging column name for an account key."""
    return STAGED_PREFIX + key.lower()


def published_name(key: str) -> str:
    """Return the published column name for an account key."""
    return "_" + key


def staged_keys(table: DataFrame) -> list[str]:
    """Return the account keys that have a staging column, in schema order."""
    return [
        name.removeprefix(STAGED_PREFIX).upper()
        for name in table.columns
        if name.startswith(STAGED_PREFIX)
    ]


def published_keys(table: DataFrame) -> list[str]:
    """Return the account keys that have a published column, in schema order."""
    return [name[1:] for name in table.columns if name.startswith("_")]


def _is_finite(column: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs({quoted(column)}) < double('Infinity')"


def finite_or_null(column: str) -> str:
    """Return SQL that replaces NaN and infinite amounts with null."""
    return f"if({_is_finite(column)}, {quoted(column)}, NULL)"


def finite_or_zero(column: str) -> str:
    """Return SQL that replaces null and non-finite amounts with 0. Adding zero normalizes -0.0 to 0.0."""
    return f"coalesce({finite_or_null(column)}, 0D) + 0D"


def round_to_thousands(column: str) -> str:
    """Return SQL that scales an amount to thousands, rounding half to even. Null and non-finite values become 0."""
    return f"coalesce(rint({finite_or_null(column)} / 1000D), 0D) + 0D"


def parse_decimal(expr: str) -> str:
    """Return SQL that casts a decimal string, optionally space-padded, to double. Any other input becomes null."""
    return rf"if({expr} <> '' AND {expr} RLIKE r'^ *{DECIMAL_PATTERN} *\z', double({expr}), NULL)"


def prevent_codegen_fusion(expr: str) -> str:
    """Wrap an expression in a no-op that excludes its projection from whole-stage codegen.

    Fused with adjacent operators, a few dozen amount expressions generate a method too large to JIT-compile,
    so the JVM interprets it at a third of the speed. A projection containing a higher-order function is not
    fused, and is split into small methods.
    """
    return f"transform(array({expr}), same -> same)[0]"


def select_amounts(
    table: DataFrame, keep_cols: Sequence[str], amount_exprs: Mapping[str, str]
) -> DataFrame:
    """Select ``keep_cols`` plus the columns in ``amount_exprs``, a mapping of output name to SQL expression."""
    exprs = list(amount_exprs.values())
    if len(exprs) > _MAX_FUSED_AMOUNTS:
        exprs[0] = prevent_codegen_fusion(exprs[0])
    return table.selectExpr(
        *keep_cols,
        *(f"{expr} AS {quoted(name)}" for name, expr in zip(amount_exprs, exprs)),
    )
