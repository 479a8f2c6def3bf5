"""Repair incorrect company ids and units before the two sources are merged and published.

Four passes run in sequence, each on the output of the previous ones: agent filings, invalid ids, filing units, and
extract line units. Each pass produces a small findings table that is joined to the sources at read time, so the
sources are not modified and each audit still reads only the columns it needs. The extract is parsed once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.amounts import (
    published_keys,
    published_name,
    staged_keys,
    staged_name,
)
from ledgermill.functions.keys import YEAR_KEY
from ledgermill.functions.metrics import Assumptions
from ledgermill.functions.text import quoted
from ledgermill.operators.joins import broadcast_if_small, lookup_join
from ledgermill.operators.selection import EXTRACT, FILING, usable_filings
from ledgermill.plans.financials import (
    to_published_schema,
    published_columns,
    sorted_company_year_records,
)
from ledgermill.plans.job import publish
from ledgermill.quality.company_ids import (
    find_filing_agents,
    invalid_company_ids,
    reassign_agent_filings,
)
from ledgermill.quality.filings import unit_error_suspects
from ledgermill.quality.reconciliation import extract_unit_errors
from ledgermill.sinks.parquet import replace_table
from ledgermill.workspace import checkpointed, stored

_IS_REPAIR = "new_siren IS NOT NULL OR factor IS NOT NULL"


@dataclass(frozen=True)
class CleanedSources:
    """Both sources after repair, and the ``findings`` applied to them.

    A finding holds a row's ``source`` and ``source_id``, the ``reason``, its ``old_siren``, and either its
    ``new_siren`` or the scale ``factor`` for its amounts. If both are null, the row was excluded.
    """

    staging: DataFrame
    extract: DataFrame
    findings: DataFrame


def _build_findings(
    df: DataFrame,
    source: str,
    reason: str,
    new_siren: str = "NULL",
    factor: str = "NULL",
) -> DataFrame:
    return checkpointed(
        df.selectExpr(
            f"'{source}' AS source",
            f"{'filing_id' if source == FILING else 'line_id'} AS source_id",
            f"'{reason}' AS reason",
            "SIREN AS old_siren",
            f"string({new_siren}) AS new_siren",
            f"double({factor}) AS factor",
        ).distinct()
    )


def _apply_findings(
    df: DataFrame, id_column: str, findings: DataFrame, update_exprs: dict[str, str]
) -> DataFrame:
    """Drop excluded rows and apply ``update_exprs``, SQL expressions that may reference the row's ``finding``."""
    finding_expr = f"struct(new_siren, factor, {_IS_REPAIR} AS stays) AS finding"
    findings_by_id = findings.selectExpr(f"source_id AS {id_column}", finding_expr)
    retained = df.join(broadcast_if_small(findings_by_id), id_column, "left").where(
        "finding.stays IS NOT FALSE"
    )
    return retained.selectExpr(
        *(
            f"{update_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def _apply_id_repairs(staging: DataFrame, findings: DataFrame) -> DataFrame:
    return _apply_findings(
        staging, "filing_id", findings, {"siren": "coalesce(finding.new_siren, siren)"}
    )


def clean_sources(staging: DataFrame, extract: DataFrame) -> CleanedSources:
    """Run the four cleaning passes. Rows without a key are left for the publish step to reject."""
    agents, extract = find_filing_agents(staging), stored(extract, "extract")
    agent_filings = reassign_agent_filings(staging, extract, agents).withColumnRenamed(
        "agent_siren", "SIREN"
    )
    agent_findings = _build_findings(
        agent_filings, FILING, "agent", new_siren="client_siren"
    )
    lines = lookup_join(
        extract.where("status = 'ok'").select("line_id", "SIREN"),
        agents,
        ["SIREN"],
        "line_id",
    )
    agent_line_findings = _build_findings(
        lines.where("names IS NOT NULL"), EXTRACT, "agent"
    )
    staging, extract = _apply_id_repairs(staging, agent_findings), _apply_findings(
        extract, "line_id", agent_line_findings, {}
    )

    invalid_ids = checkpointed(invalid_company_ids(staging))
    checked_filings = lookup_join(
        usable_filings(staging).select("filing_id", "SIREN"),
        invalid_ids,
        ["SIREN"],
        "filing_id",
    )
    id_findings = _build_findings(
        checked_filings.where("problem IS NOT NULL"),
        FILING,
        "invalid_id",
        new_siren="suggested_siren",
    )
    staging = _apply_id_repairs(staging, id_findings)

    unit_findings = _build_findings(
        unit_error_suspects(staging),
        FILING,
        "unit",
        factor="if(direction = 'high', 0.001, 1000)",
    )
    rescale_template = (
        "{0} * if(finding.factor > 1, 1000, 1) / if(finding.factor < 1, 1000, 1)"
    )
    amount_exprs = {
        name: rescale_template.format(quoted(name))
        for name in map(staged_name, staged_keys(staging))
    }
    staging = _apply_findings(staging, "filing_id", unit_findings, amount_exprs)

    line_unit_findings = _build_findings(
        extract_unit_errors(staging, extract), EXTRACT, "unit", factor="0.001"
    )
    rescale_template = "if(finding IS NULL, {0}, rint({0} / 1000))"
    amount_exprs = {
        name: rescale_template.format(quoted(name))
        for name in map(published_name, published_keys(extract))
    }
    extract = _apply_findings(extract, "line_id", line_unit_findings, amount_exprs)

    findings = reduce(
        lambda acc, df: acc.union(df),
        [
            agent_findings,
            agent_line_findings,
            id_findings,
            unit_findings,
            line_unit_findings,
        ],
    )
    return CleanedSources(staging, extract, findings)


@dataclass(frozen=True)
class CleanedRelease:
    """The published ``table`` and its ``lineage``, both as stored.

    The lineage records the ``source`` and ``source_id`` of each company-year, and whether that row's id
    (``id_repaired``) or unit (``unit_repaired``) was corrected.
    """

    table: DataFrame
    lineage: DataFrame

    def traced(self, columns: Sequence[str]) -> DataFrame:
        """Return the lineage of each published row, joined with the requested ``columns``."""
        return self.lineage.join(
            self.table.select(*YEAR_KEY, *columns).hint("merge"), YEAR_KEY
        )


def _build_lineage(selected_records: DataFrame, findings: DataFrame) -> DataFrame:
    origins = selected_records.selectExpr(
        *YEAR_KEY, "source", "coalesce(filing_id, line_id) AS source_id"
    )
    repair_flags = {
        "id_repaired": F.count("new_siren") > 0,
        "unit_repaired": F.count("factor") > 0,
    }
    repairs = findings.groupBy("source", "source_id").agg(
        *(flag.alias(name) for name, flag in repair_flags.items())
    )
    lineage = origins.join(
        repairs.hint("merge"), ["source", "source_id"], "left"
    ).fillna(False, list(repair_flags))
    return lineage.select(*origins.columns, *repair_flags)


def publish_cleaned(
    cleaned: CleanedSources,
    output_path: str,
    records_path: str,
    assumptions: Assumptions = Assumptions(),
) -> CleanedRelease:
    """Publish the merged table, writing ``repairs``, ``set_aside``, ``lineage`` and rejects under ``records_path``.

    Record selection runs once, and both the table and its lineage are built from the checkpointed result.
    """
    replace_table(
        cleaned.findings.where(_IS_REPAIR).hint("rebalance"), f"{records_path}/repairs"
    )
    exclusions = cleaned.findings.where(f"NOT ({_IS_REPAIR})").drop(
        "new_siren", "factor"
    )
    replace_table(exclusions.hint("rebalance"), f"{records_path}/set_aside")
    sources = cleaned.staging, cleaned.extract
    selected_records = checkpointed(sorted_company_year_records(*sources))
    table = to_published_schema(
        selected_records, published_columns(*sources), assumptions
    )
    release = publish(*sources, output_path, records_path, table=table)
    return CleanedRelease(
        release.table,
        replace_table(
            _build_lineage(selected_records, cleaned.findings),
            f"{records_path}/lineage",
        ),
    )
