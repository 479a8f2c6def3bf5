"""Code mapping from each account to its source form line and cell."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgermill.functions.amounts import STAGED_PREFIX
from ledgermill.functions.keys import IDENTITY_COLUMNS
from ledgermill.sources.filings import CELLS

NET_RESULT = "DI"

# Each account becomes a column, so a table with more rows than this is not a valid mapping.
MAX_ACCOUNTS = 5_000


class MappedAccount(NamedTuple):
    """Maps account ``key`` to cell number ``cell`` of form line ``line_code``."""

    key: str
    line_code: str
    cell: int


@dataclass(frozen=True)
class CodeMapping:
    """Validated mapping that defines the staging table's amount and identity columns and their order.

    If ``all_identity`` is set, any other identity fields found in the filings are staged as well.
    """

    accounts: tuple[MappedAccount, ...]
    identity: tuple[str, ...] = IDENTITY_COLUMNS
    all_identity: bool = False

    def __post_init__(self) -> None:
        if any(
            not account.key or account.line_code is None for account in self.accounts
        ):
            raise ValueError(
                "The mapping has a row without an account key or a line code"
            )
        if NET_RESULT not in self.keys:
            raise ValueError(
                f"The mapping lacks {NET_RESULT}, which decides whether a filing is kept"
            )
        if duplicate_keys := sorted(
            key
            for key, count in Counter(map(str.upper, self.keys)).items()
            if count > 1
        ):
            raise ValueError(
                f"The mapping repeats the keys {', '.join(duplicate_keys)}"
            )
        if invalid_keys := [
            account.key
            for account in self.accounts
            if account.cell not in range(1, len(CELLS) + 1)
        ]:
            raise ValueError(
                f"The mapping names a cell outside 1 to {len(CELLS)} for {', '.join(invalid_keys)}"
            )

    @classmethod
    def from_table(cls, df: DataFrame) -> CodeMapping:
        """Build a mapping from the columns ``account_key``, ``starting_from`` (the line code) and ``col_number``."""
        rows = df.selectExpr(
            "account_key", "starting_from", "try_cast(col_number AS INT)"
        ).take(MAX_ACCOUNTS + 1)
        if len(rows) > MAX_ACCOUNTS:
            raise ValueError(f"The mapping has more than {MAX_ACCOUNTS} rows")
        return cls(tuple(MappedAccount(*row) for row in rows))

    def with_identity(
        self, fields: Iterable[str], all_identity: bool = False
    ) -> CodeMapping:
        """Return a copy that also includes the given identity fields, or all of them if ``all_identity`` is set."""
        return CodeMapping(
            self.accounts, tuple(dict.fromkeys([*self.identity, *fields])), all_identity
        )

    @property
    def keys(self) -> list[str]:
        """The account keys."""
        return [account.key for account in self.accounts]

    @property
    def net_result(self) -> MappedAccount:
        """The mapping entry for the net result account."""
        return self.accounts[self.keys.index(NET_RESULT)]


def validate_mapping(df: DataFrame) -> DataFrame:
    """Validate a mapping table and add each account's staging column name. Any invalid row fails the whole table."""
    CodeMapping.from_table(df)
    amount_column = f"concat('{STAGED_PREFIX}', lower(account_key)) AS amount_column"
    return df.selectExpr(
        "account_key", "int(col_number) AS col_number", "starting_from", amount_column
    )


def read_mapping(spark: SparkSession, path: str) -> CodeMapping:
    """Load the mapping from Parquet or a CSV file with a header. ``key`` is accepted as an alias of ``account_key``."""
    df = (
        spark.read.csv(path, header=True, escape='"')
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    return CodeMapping.from_table(df.withColumnRenamed("key", "account_key"))
