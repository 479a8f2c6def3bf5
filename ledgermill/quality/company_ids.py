"""Detect filings staged under the wrong company id: a mistyped id, an establishment id or a filing agent's id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.keys import CLOSING_DATE_COLUMN
from ledgermill.functions.text import normalize_text
from ledgermill.operators.joins import lookup_join, prefilter_by_bitmap
from ledgermill.operators.selection import usable_filings
from ledgermill.workspace import checkpointed

_DIGITS = 9


def _has_digits(count: int) -> Column:
    return F.col("SIREN").rlike(rf"^[0-9]{{{count}}}\z")


def _passes_luhn() -> Column:
    weighted = "transform(sequence(1, 9), place -> try_cast(substr(SIREN, place, 1) AS INT) * (2 - place % 2))"
    return F.expr(
        f"aggregate({weighted}, 0L, (total, term) -> total + term div 10 + term % 10) % 10 <=> 0"
    )


def _find_typo_matches(filings: DataFrame, ids: DataFrame) -> DataFrame:
    """Match each id to the highest-scoring id (``twin``) that has the same identity and differs by one digit.

    A match must have a higher score (``standing``) than the id itself. The blocking key masks one digit, so each
    window partition contains at most ten ids.
    """
    name = normalize_text("denomination")
    address = normalize_text("adresse")
    pairs = ((name, address), (name, F.col("code_postal")))
    identity_hashes = F.array(
        *(F.when(a.isNotNull() & b.isNotNull(), F.xxhash64(a, b)) for a, b in pairs)
    )
    identities = (
        filings.where(_has_digits(_DIGITS))
        .select("SIREN", F.explode(identity_hashes).alias("identity"))
        .dropna()
    )
    masked_ids = F.array(
        *(F.overlay("SIREN", F.lit("?"), index + 1) for index in range(_DIGITS))
    )
    candidates = (
        identities.distinct()
        .join(ids.hint("merge"), "SIREN")
        .withColumn("blanked", F.explode(masked_ids))
    )
    sort_key = F.struct((-F.col("standing")).alias("rank"), "SIREN")
    with_best = candidates.withColumn(
        "best", F.min(sort_key).over(Window.partitionBy("identity", "blanked"))
    )
    return (
        with_best.where("-best.rank > standing")
        .groupBy("SIREN")
        .agg(F.min("best")["SIREN"].alias("twin"))
    )


def invalid_company_ids(staging: DataFrame, check_digits: bool = False) -> DataFrame:
    """Find invalid ids that split a company's history, with the likely correction in ``suggested_siren``.

    An id is ``mistyped`` if a staged id with more filings differs by one digit and has the same name at the same
    address or postcode. An ``establishment_id`` has fourteen digits and starts with the company id. Any other id
    without nine digits is ``malformed``. Set ``check_digits`` for registries whose ids end in a Luhn check digit:
    an id that fails the check ranks below any match that passes it, and is a ``bad_check_digit`` if there is none.
    """
    filings = usable_filings(staging)
    score = (
        F.when(_passes_luhn(), F.col("filings")).otherwise(0)
        if check_digits
        else F.col("filings")
    )
    filing_counts = filings.groupBy("SIREN").agg(
        F.count_distinct("filing_id").alias("filings")
    )
    ids = checkpointed(filing_counts.withColumn("standing", score))
    problem = (
        F.when(_has_digits(14), "establishment_id")
        .when(~_has_digits(_DIGITS), "malformed")
        .when(F.col("twin").isNotNull(), "mistyped")
        .when(F.col("standing") == 0, "bad_check_digit")
    )
    suggestion = F.when(_has_digits(14), F.substring("SIREN", 1, _DIGITS)).otherwise(
        F.col("twin")
    )
    with_matches = ids.join(
        _find_typo_matches(filings, ids).hint("merge"), "SIREN", "left"
    )
    invalid = with_matches.withColumns(
        {"problem": problem, "suggested_siren": suggestion}
    ).where("problem IS NOT NULL")
    # Ids without a suggestion use their own id as the join key to avoid skew from null keys.
    count_lookup = ids.selectExpr("SIREN AS meant", "filings AS known").hint("merge")
    return invalid.join(
        count_lookup, F.expr("coalesce(suggested_siren, SIREN) = meant"), "left"
    ).selectExpr(
        "SIREN",
        "problem",
        "filings",
        "suggested_siren",
        "if(suggested_siren IS NULL, 0, coalesce(known, 0)) AS suggestion_filings",
    )


def find_filing_agents(staging: DataFrame, min_names: int = 5) -> DataFrame:
    """Find filing agents: ``SIREN`` ids whose filings have at least ``min_names`` distinct company names."""
    name_counts = (
        usable_filings(staging)
        .groupBy("SIREN")
        .agg(F.count_distinct(normalize_text("denomination")).alias("names"))
    )
    return checkpointed(name_counts.where(F.col("names") >= min_names))


def reassign_agent_filings(
    staging: DataFrame, extract: DataFrame, agents: DataFrame
) -> DataFrame:
    """Resolve the client company of each filing submitted under an agent's id (see :func:`find_filing_agents`).

    Each one is matched on name and postcode against filings and extract lines with a nine-digit, non-agent id.
    ``client_siren`` is the id with the most matching records, with ties broken by lowest id. ``witnesses`` is its
    match count, and ``candidate_ids`` is the number of distinct ids matched.
    """
    join_keys = ["name", "postcode"]
    filings = usable_filings(staging).select(
        F.col("filing_id").alias("row_id"),
        "SIREN",
        CLOSING_DATE_COLUMN,
        normalize_text("denomination").alias("name"),
        F.nullif(F.col("code_postal"), F.lit("")).alias("postcode"),
    )
    lines = extract.where("status = 'ok'").select(
        "line_id", "SIREN", F.lit(None), normalize_text("company_name"), "postcode"
    )
    records = checkpointed(
        lookup_join(filings.distinct().union(lines), agents, ["SIREN"], "row_id")
    )
    agent_filings = records.where(
        f"names IS NOT NULL AND {CLOSING_DATE_COLUMN} IS NOT NULL"
    )
    candidates = prefilter_by_bitmap(
        records.where(F.col("names").isNull() & _has_digits(_DIGITS)),
        agent_filings,
        join_keys,
    )
    match_counts = (
        candidates.dropna(subset=join_keys).groupBy(*join_keys, "SIREN").count()
    )
    clients = match_counts.groupBy(*join_keys).agg(
        F.expr("min(struct(-count, SIREN)).SIREN AS client_siren"),
        F.max("count").alias("witnesses"),
        F.count("*").alias("candidate_ids"),
    )
    resolved = lookup_join(
        agent_filings, checkpointed(clients), join_keys, "row_id"
    ).fillna(0, ["witnesses", "candidate_ids"])
    return resolved.selectExpr(
        "row_id AS filing_id",
        "SIREN AS agent_siren",
        CLOSING_DATE_COLUMN,
        "client_siren",
        "witnesses",
        "candidate_ids",
    )
