"""Shared test fixtures: a Spark session, two datasets and settings for a small job."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ledgermill.plans import job
from ledgermill.session import build_session
from ledgermill.sources import tables
from tests import samples
from tests.samples import (
    TRUNCATED_XML,
    MONTH_FOLDER,
    make_accounts_xml,
    make_delivery_archive,
)


@pytest.fixture(scope="session")
def spark():
    """Spark session with AQE coalescing disabled, so small inputs are partitioned and shuffled like large tables."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Directory of a sample dataset with a few thousand typical filings."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Directory of the smallest sample, extended with every tie, invalid record and edge case the rules cover."""
    output_dir = tmp_path_factory.mktemp("odd")
    samples.write_edge_case_dataset(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def mapping(spark, odd_dir):
    """The sample code mapping."""
    return tables.mapping(spark, odd_dir)


@pytest.fixture(scope="session")
def staging_of(spark, data_root):
    """Factory that builds a staging DataFrame from ``samples.filing`` rows."""

    def build_staging_df(*rows: dict):
        return spark.createDataFrame(
            samples.to_arrow_table(data_root / "sf0.001", "staged_filings", rows)
        )

    return build_staging_df


@pytest.fixture
def settings(tmp_path, sample_dir) -> job.JobSettings:
    """Settings for a job with two archives in the landing directory, an extract file and no existing output."""
    samples.write_files(
        tmp_path,
        {
            f"{MONTH_FOLDER}/a.zip": make_delivery_archive(
                make_accounts_xml("1", 5000),
                make_accounts_xml("2", 6000),
                make_accounts_xml("", 1),
            ),
            f"{MONTH_FOLDER}/b.zip": make_delivery_archive(
                make_accounts_xml("3", 7000),
                make_accounts_xml("2", 8000),
                TRUNCATED_XML,
            ),
            "extract.csv": "SIREN,Années de l'exercice,FL sales,YP staff\n3,2020,1,9\n4,2020,2,9\n,2020,3,9\n".encode(),
        },
    )
    return job.JobSettings(
        mapping_path=tables.path(sample_dir, "code_mapping"),
        archive_folder=f"{tmp_path}/landing",
        extract_file=f"{tmp_path}/extract.csv",
        staging_path=f"{tmp_path}/staging",
        output_path=f"{tmp_path}/financials",
        rejects_path=f"{tmp_path}/rejects",
    )
