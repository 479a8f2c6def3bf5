"""Batch job that ingests new deliveries, then rebuilds and publishes the company-year table from all of staging."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgermill import storage
from ledgermill.functions.amounts import published_keys, staged_keys
from ledgermill.functions.keys import CLOSING_DATE_COLUMN, YEAR_KEY
from ledgermill.functions.metrics import Assumptions, missing_codes
from ledgermill.operators.selection import EXTRACT, FILING, unusable_filings
from ledgermill.plans.by_company import StagingByCompany
from ledgermill.plans.changes import changed_years, files_for, years_touched
from ledgermill.plans.controls import Audit, WriteStats, checksum
from ledgermill.plans.financials import full_table, select_company_year_records
from ledgermill.plans.ingest import ingest
from ledgermill.plans.ranged_refresh import refresh_ranges, refresh_unusable
from ledgermill.plans.replay import replay
from ledgermill.plans.retraction import Retraction, retraction_effects
from ledgermill.sinks.parquet import replace_table
from ledgermill.sinks.ranged import RangedRelease
from ledgermill.sinks.releases import ReleaseFolder
from ledgermill.sinks.staging import StagingTable
from ledgermill.sources.extract import load_extract, unusable_lines
from ledgermill.sources.files import list_data_files
from ledgermill.sources.landing import find_files, is_archive
from ledgermill.sources.mapping import read_mapping
from ledgermill.sources.staging import read_staging
from ledgermill.workspace import checkpointed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobSettings:
    """Input and output settings for a run. Any path may be a URI on any file system the session supports.

    The input is ``archive_folder``, falling back to a single ``archive_file``. If the landing area is stored as a
    packed table, ``landing_table`` points to it and both inputs are paths inside it. Rejects are written to the
    ``archives``, ``filings`` and ``extract`` folders under ``rejects_path``. ``extra_identity`` lists additional
    filing identity fields to stage and publish, and ``all_identity`` includes all of them.

    The output is replaced by renaming, or is a ``ReleaseFolder`` if ``versioned_output`` is set. Previous releases are
    retained for rollback; all but the last ``kept_releases`` of them are reported as expired. With ``rows_per_range``
    the output is a ``RangedRelease``, and a run rewrites only the ranges affected by its deliveries.

    Two settings apply only to full rebuilds. With ``totals_path``, a run writes its control totals there and
    publishes only if they reconcile. With ``company_buckets``, it maintains a ``StagingByCompany`` next to staging
    and publishes from that.
    """

    mapping_path: str
    staging_path: str
    output_path: str
    rejects_path: str
    archive_folder: str | None = None
    archive_file: str | None = None
    landing_table: str | None = None
    extract_file: str | None = None
    merge: bool = False
    extra_identity: Sequence[str] = ()
    all_identity: bool = False
    versioned_output: bool = False
    kept_releases: int | None = None
    assumptions: Assumptions = Assumptions()
    totals_path: str | None = None
    company_buckets: int | None = None
    rows_per_range: int | None = None

    def __post_init__(self) -> None:
        if self.merge and self.extract_file is None:
            raise ValueError("Merging needs an extract file")
        if self.archive_folder is None and self.archive_file is None:
            raise ValueError("Name an archive folder or one archive")
        if self.rows_per_range and (
            self.versioned_output or self.totals_path or self.company_buckets
        ):
            raise ValueError(
                "An output in ranges is not rebuilt, so it takes no release folders, totals or buckets"
            )
        for path in filter(
            None, (*self.inputs, self.extract_file, *self.outputs[1:], self.totals_path)
        ):
            if PurePosixPath(path).is_relative_to(self.output_path):
                raise ValueError(
                    f"The output is replaced on every run, so it cannot hold {path}"
                )

    @property
    def inputs(self) -> list[str]:
        """Paths of the landing area, the mapping and, when merging, the extract."""
        landing_path = self.landing_table or self.archive_folder or self.archive_file
        return [
            landing_path,
            self.mapping_path,
            *([self.extract_file] if self.merge else []),
        ]

    @property
    def outputs(self) -> list[str]:
        """Paths of the published table, staging and the rejects."""
        return [self.output_path, self.staging_path, self.rejects_path]


@dataclass(frozen=True)
class Release:
    """The published table, each source's missing account codes (treated as 0), and the paths of previous releases.

    ``totals`` holds the run's control totals, if any were collected.
    """

    table: DataFrame
    missing_codes: dict[str, list[str]]
    earlier: Sequence[str]
    totals: DataFrame | None = None

    def expired(self, kept: int) -> Sequence[str]:
        """Return all previous releases except the last ``kept``. Deleting them is left to the storage owner."""
        return self.earlier[: max(len(self.earlier) - kept, 0)]


def _write_rejects(
    staging: DataFrame | None, extract: DataFrame | None, rejects_path: str
) -> dict[str, int]:
    """Write the invalid rows and return the reject count for each source."""
    sources = {
        FILING: (staging, "filings", unusable_filings),
        EXTRACT: (extract, "extract", unusable_lines),
    }
    reject_counts = {}
    for source, (df, folder, select_invalid) in sources.items():
        if df is None:
            continue
        observation = Observation()
        rejects = (
            select_invalid(df)
            .hint("rebalance")
            .observe(observation, F.count("*").alias("rows"))
        )
        replace_table(rejects, f"{rejects_path}/{folder}")
        reject_counts[source] = observation.get["rows"]
    return reject_counts


def _find_missing_accounts(
    staging: DataFrame | None, extract: DataFrame | None
) -> dict[str, list[str]]:
    """Log and return the account codes missing from each source's schema."""
    sources = {FILING: (staging, staged_keys), EXTRACT: (extract, published_keys)}
    missing = {
        source: missing_codes(get_keys(df))
        for source, (df, get_keys) in sources.items()
        if df is not None
    }
    for source, codes in missing.items():
        if codes:
            log.warning(
                "Source '%s' has no column for the accounts %s; they count as 0",
                source,
                ", ".join(codes),
            )
    return missing


def publish(
    staging: DataFrame | None,
    extract: DataFrame | None,
    output_path: str,
    rejects_path: str,
    assumptions: Assumptions = Assumptions(),
    versioned: bool = False,
    *,
    table: DataFrame | None = None,
    verify: Callable[[WriteStats], None] | None = None,
) -> Release:
    """Replace the output with the company-year table of one or both sources, and write invalid rows to the rejects.

    Pass ``table`` if there is a cheaper way to compute it. ``verify`` is called with the write statistics before
    the release is committed; if it raises, the previous release stays in place.
    """
    reject_counts = _write_rejects(staging, extract, rejects_path)
    missing = _find_missing_accounts(staging, extract)
    if table is None:
        table = full_table(staging, extract, assumptions)
    observation = Observation()

    def verify_write() -> None:
        verify(WriteStats(reject_counts, **observation.get))

    if verify is not None:
        table = table.observe(
            observation,
            F.count("*").alias("rows"),
            checksum("C_IS_Sales").alias("checksum"),
        )
    if versioned:
        folder = ReleaseFolder(table.sparkSession, output_path)
        return Release(
            folder.publish(table, verify and verify_write),
            missing,
            folder.releases()[:-1],
        )
    published = replace_table(table, output_path, verify and verify_write)
    return Release(
        published,
        missing,
        storage.list_backup_versions(table.sparkSession, output_path),
    )


class _JobRunner:
    """Runs the job steps. The constructor validates all paths, the mapping and the extract without modifying them."""

    def __init__(self, spark: SparkSession, settings: JobSettings) -> None:
        for path in filter(
            None, (*settings.inputs, *settings.outputs, settings.totals_path)
        ):
            storage.check_reachable(spark, path, must_exist=path in settings.inputs)
        self.spark, self.settings = spark, settings
        mapping = read_mapping(spark, settings.mapping_path)
        self.mapping = mapping.with_identity(
            settings.extra_identity, settings.all_identity
        )
        self.extract, self._records = (
            load_extract(spark, settings.extract_file) if settings.merge else (None, 0)
        )
        self.staging = StagingTable(spark, settings.staging_path, mapping.keys)
        self.stores = (settings.staging_path, f"{settings.rejects_path}/archives")
        self._audit = (
            Audit(spark, settings.totals_path) if settings.totals_path else None
        )

    def landed_files(self) -> DataFrame:
        packed = (
            self.spark.read.parquet(self.settings.landing_table)
            if self.settings.landing_table
            else None
        )
        return find_files(
            self.spark,
            self.settings.archive_folder,
            self.settings.archive_file,
            packed=packed,
        )

    def staged_rows(self) -> DataFrame:
        return read_staging(self.spark, self.settings.staging_path, self.mapping.keys)

    def ingest(self) -> None:
        files = self.landed_files()
        if self._audit is None:
            totals = ingest(files.where(is_archive()), self.mapping, *self.stores)
        else:
            # Checkpoint the folder listing so that a file arriving mid-run is excluded from both counts.
            files = files if "file_bytes" in files.columns else checkpointed(files)
            landed_count, ignored_count = files.agg(
                F.count("*"), F.count_if(~is_archive())
            ).first()
            initial_staged_count = self.staging.start().count()
            totals = ingest(files.where(is_archive()), self.mapping, *self.stores)
            self._audit.enter_ingest(
                landed_count, ignored_count, totals, initial_staged_count
            )
        log.info(
            "Examined deliveries: %s",
            {f"{total.stage} {total.outcome}": total.records for total in totals},
        )

    def _update_ranges(self) -> Release:
        settings = self.settings
        staging = self.staging.start()
        refresh_unusable(f"{settings.rejects_path}/filings", staging)
        _write_rejects(None, self.extract, settings.rejects_path)
        release = RangedRelease(
            self.spark, settings.output_path, settings.rows_per_range
        )
        extract_fingerprint = (
            repr(list_data_files(self.spark, settings.extract_file))
            if settings.merge
            else ""
        )
        table = refresh_ranges(
            release, staging, self.extract, extract_fingerprint, settings.assumptions
        )
        return Release(
            table,
            _find_missing_accounts(staging.without_rows(), self.extract),
            earlier=(),
        )

    def release(self) -> Release:
        settings = self.settings
        audit = self._audit
        table = None
        if settings.rows_per_range:
            return self._update_ranges()
        staging = self.staged_rows()
        if audit is not None:
            audit.enter_contests(staging, self.extract, self._records)
        if settings.company_buckets:
            by_company = StagingByCompany(
                f"{self.staging.path}.by-company", settings.company_buckets
            )
            table = full_table(
                by_company.catch_up(self.staging.start()),
                self.extract,
                settings.assumptions,
            )
        publish_args = (
            settings.output_path,
            settings.rejects_path,
            settings.assumptions,
            settings.versioned_output,
        )
        release = publish(
            staging,
            self.extract,
            *publish_args,
            table=table,
            verify=audit and audit.close,
        )
        if settings.kept_releases is not None:
            for path in release.expired(settings.kept_releases):
                log.info("Expired release: %s", path)
        return replace(release, totals=audit and audit.stored_totals())


def ingest_deliveries(spark: SparkSession, settings: JobSettings) -> DataFrame:
    """Ingest the deliveries and return the full, updated staging table."""
    runner = _JobRunner(spark, replace(settings, merge=False, totals_path=None))
    runner.ingest()
    return runner.staged_rows()


def replay_rejects(spark: SparkSession, settings: JobSettings) -> DataFrame:
    """Stage the quarantined filings that can be repaired, and return the status of every retried filing."""
    runner = _JobRunner(spark, replace(settings, merge=False, totals_path=None))
    return replay(
        runner.landed_files().where(is_archive()), runner.mapping, *runner.stores
    )


def run(spark: SparkSession, settings: JobSettings) -> Release:
    """Run the job end to end. Rerunning it publishes the same rows.

    An unreachable path, an invalid mapping or an invalid header fails the job before any output is written.
    """
    runner = _JobRunner(spark, settings)
    runner.ingest()
    return runner.release()


def republish(spark: SparkSession, settings: JobSettings) -> Release:
    """Publish the current staging table without ingesting deliveries, e.g. after a replay or a restore."""
    storage.check_reachable(spark, settings.staging_path, must_exist=True)
    return _JobRunner(spark, settings).release()


def read_published_table(spark: SparkSession, settings: JobSettings) -> DataFrame:
    """Read the latest release for the given job settings."""
    if settings.rows_per_range:
        return RangedRelease(spark, settings.output_path).read()
    if settings.versioned_output:
        return ReleaseFolder(spark, settings.output_path).read()
    return spark.read.parquet(settings.output_path)


def refresh(
    spark: SparkSession, settings: JobSettings, since: int | None = None
) -> DataFrame:
    """Run the job and classify each company-year in the filings as ``new``, ``replaced`` or ``kept``.

    The baseline is staging version ``since``, which defaults to the version just before this run. Previously selected
    filings are recomputed only for company-years whose rows have changed, reading only files that may contain them.
    """
    runner = _JobRunner(spark, settings)
    baseline = (
        runner.staging.start() if since is None else runner.staging.snapshot(since)
    )
    runner.ingest()
    release = runner.release()
    latest = runner.staging.snapshot()
    years = years_touched(latest.changes_since(baseline))
    changes = changed_years(
        files_for(baseline, years).read(),
        files_for(latest, years).read(),
        years,
        ["C_IS_Sales"],
    )
    report_cols = [CLOSING_DATE_COLUMN, "_DI", "C_IS_Sales", "C_IS_EBITDA"]
    # A merged release omits the filing wherever the extract takes precedence.
    current = (
        select_company_year_records(latest.read(), columns=report_cols)
        if settings.merge
        else release.table
    )
    return (
        current.select(*YEAR_KEY, *report_cols)
        .join(changes.hint("merge"), YEAR_KEY, "left")
        .withColumn(
            "old_sales", F.expr("if(change IS NULL, C_IS_Sales, old.C_IS_Sales)")
        )
        .selectExpr(
            *YEAR_KEY, *report_cols, "old_sales", "coalesce(change, 'kept') AS change"
        )
    )


def retract(
    spark: SparkSession,
    settings: JobSettings,
    first_day: date,
    last_day: date,
    skip_undated: bool = False,
) -> DataFrame:
    """Retract the deliveries in the date range, republish, and report the effect on each company-year.

    Retracted rows are moved to the ``withdrawn`` folder under the rejects path. Rerunning changes no further rows.
    """
    runner = _JobRunner(spark, settings)
    quarantine_path = f"{settings.rejects_path}/withdrawn"
    retracted = Retraction(
        settings.staging_path, quarantine_path, first_day, last_day, skip_undated
    ).run(spark)
    runner.release()
    return retraction_effects(runner.staging.snapshot(), retracted)
