"""Tests for sketch error bounds and model accuracy on held-out data."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import (
    GeneralizedLinearRegressionModel,
    LinearRegressionModel,
)
from pyspark.sql import functions as F

from ledgermill.analytics import queries as analytics
from ledgermill.analytics.peers import PROFILE_FEATURES, build_company_profiles
from ledgermill.analytics.sectors import get_trading_years
from ledgermill.models import (
    anomalies,
    losses,
    sales,
    sales_index,
    sector_guess,
    segments,
)
from ledgermill.models import queries as models
from ledgermill.plans.queries_sql import FILING_TABLES
from ledgermill.quality import queries as quality
from ledgermill.quality import sketches
from ledgermill.sources import tables
from tests.comparing import assert_rows, run_sql
from tests.samples import filing


@pytest.fixture(scope="module")
def staging(spark, sample_dir):
    return tables.staging(spark, sample_dir)


@pytest.fixture(scope="module")
def many_companies(spark):
    """Skewed ids far exceeding sketch capacity: a hot key (a third of rows), 40 near the threshold, and a long tail."""
    return spark.range(300_000, numPartitions=6).selectExpr(
        "string(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 37 = 0 THEN int(sqrt(id / 187.5))"
        " ELSE 100 + id % 150001 END) AS siren",
        "'20201231' AS date_cloture_exercice",
        "'C' AS code_type_bilan",
        "'00' AS code_motif",
        "string(2021 + id div 150000) AS delivery_year",
        "concat('0', 1 + id % 4) AS delivery_month",
    )


def test_approx_company_counts_are_within_tolerance(many_companies):
    sketch_df = sketches.monthly_company_sketches(many_companies)
    months = many_companies.toPandas().groupby(["delivery_year", "delivery_month"])[
        "siren"
    ]
    seen = set()
    for (month, ids), row in zip(
        months,
        sorted(sketches.estimate_company_counts(sketch_df).collect()),
        strict=True,
    ):
        seen |= set(ids)
        assert row[:3] == (*month, len(ids))
        assert row[3:] == pytest.approx((ids.nunique(), len(seen)), rel=0.03)
    range_ids = set(months.get_group(("2021", "04"))) | set(
        months.get_group(("2022", "01"))
    )
    assert sketches.estimate_companies_between(
        sketch_df, "2021-04", "2022-01"
    ) == pytest.approx(len(range_ids), rel=0.03)


def test_company_counts_skip_rows_without_a_key(spark, odd_dir):
    exact_counts = run_sql(
        f"""WITH {FILING_TABLES}
        SELECT u.delivery_year, u.delivery_month, count(*) AS staged_rows, count(DISTINCT u.SIREN) AS companies
        FROM usable u JOIN staged_filings USING (filing_id) GROUP BY ALL""",
        odd_dir,
    )
    assert_rows(
        quality.approx_company_counts(spark, odd_dir).drop("companies_so_far"),
        exact_counts,
    )


def test_heavy_filers_finds_all_heavy_hitters(spark, odd_dir, many_companies):
    for df in (many_companies, tables.staging(spark, odd_dir)):
        ids = df.select("siren").toPandas()["siren"].dropna().str.strip(" ")
        counts = Counter(ids[ids != ""].str.rjust(9, "0"))
        total, actual = counts.total(), sketches.heavy_filers(df).collect()
        assert {siren for siren, count in counts.items() if count >= total / 1000} <= {
            row.SIREN for row in actual
        }
        for row in actual:
            assert row.total_rows == total
            assert (
                abs(row.estimated_rows - counts[row.SIREN])
                <= total / 2000
                <= counts[row.SIREN]
            )


def assert_within_rank_error(quantile_rows: list, amounts: pd.DataFrame) -> None:
    unpivoted = amounts.melt("year").astype({"value": float})
    groups = unpivoted[np.isfinite(unpivoted["value"])].groupby(["year", "variable"])[
        "value"
    ]
    assert len(quantile_rows) == groups.ngroups
    for year, key, count, *estimates in quantile_rows:
        values = groups.get_group((year, f"amt_{key.lower()}")).to_numpy()
        assert count == len(values)
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * count - 1


def test_account_quantiles_skip_non_finite_values(spark, odd_dir):
    amount_rows = run_sql(
        f"WITH {FILING_TABLES} SELECT year::INT AS year, COLUMNS('^amt_') FROM best",
        odd_dir,
    )
    assert_within_rank_error(
        quality.approx_account_quantiles(spark, odd_dir).collect(),
        pd.DataFrame(amount_rows),
    )


def test_account_quantiles_stay_within_rank_error_above_sketch_capacity(many_companies):
    df = many_companies.dropDuplicates(["siren"]).withColumn(
        "amt_fl", F.exp(F.xxhash64("siren") / 1e18)
    )
    amounts = df.selectExpr("2020 AS year", "amt_fl").toPandas()
    assert_within_rank_error(sketches.account_quantiles(df).collect(), amounts)


def test_approx_similar_companies_has_high_recall(spark, sample_dir, staging):
    profiles = (
        build_company_profiles(staging)
        .toPandas()
        .set_index("SIREN")[list(PROFILE_FEATURES)]
    )
    neighbours = analytics.approx_similar_companies(spark, sample_dir).toPandas()
    kth_distance = profiles.apply(
        lambda profile: np.sort(np.linalg.norm(profiles - profile, axis=1))[5], axis=1
    )
    assert len(neighbours) == 5 * len(profiles)
    assert (
        neighbours["distance"].to_numpy()
        <= kth_distance[neighbours["SIREN"]].to_numpy() + 1e-9
    ).mean() > 0.97


def test_sales_model_halves_median_baseline_error(staging, tmp_path):
    predictions_df = sales.estimate_missing_sales(staging, f"{tmp_path}/model")
    sheets_df = sales.select_balance_sheets(staging)
    baseline = (
        sheets_df.where("date_cloture_exercice < '2022' AND amt_fl > 0")
        .agg(F.median("amt_fl"))
        .first()[0]
    )
    test_set = predictions_df.where("role = 'test'").toPandas()
    assert len(test_set) >= 200
    assert (
        np.log(test_set["estimated_sales"] / test_set["amt_fl"]).abs().median()
        < np.log(baseline / test_set["amt_fl"]).abs().median() / 2
    )

    rescored_df = sales.with_estimated_sales(
        sheets_df.where("amt_fl IS NULL"),
        LinearRegressionModel.load(f"{tmp_path}/model"),
    )
    columns = ("filing_id", "estimated_sales")
    assert_rows(
        predictions_df.where("role = 'missing'").select(*columns),
        rescored_df.select(*columns).collect(),
    )
    perturbed_df = staging.withColumn(
        "amt_fl", F.expr("if(date_cloture_exercice >= '2022', amt_fl * 7, amt_fl)")
    )
    refit_predictions_df = sales.estimate_missing_sales(
        perturbed_df, f"{tmp_path}/other"
    )
    assert_rows(
        refit_predictions_df.select(*columns), predictions_df.select(*columns).collect()
    )


def test_loss_model_has_high_out_of_time_auc_and_is_calibrated(staging, tmp_path):
    predictions_df = losses.predict_next_year_loss(staging, f"{tmp_path}/model")
    labelled = predictions_df.dropna().toPandas()
    scores = labelled.groupby("next_year_loss")["loss_probability"]
    assert (
        scores.get_group(True).to_numpy()[:, None] > scores.get_group(False).to_numpy()
    ).mean() > 0.8
    assert (
        abs(labelled["loss_probability"].mean() - labelled["next_year_loss"].mean())
        < 0.05
    )

    as_of_2021_df = losses.build_loss_examples(
        staging.where("date_cloture_exercice < '2022'")
    ).where("year = 2021")
    rescored_df = losses.with_loss_probability(
        as_of_2021_df, GeneralizedLinearRegressionModel.load(f"{tmp_path}/model")
    )
    assert_rows(
        predictions_df.where("year = 2021").drop("next_year_loss"),
        rescored_df.drop("next_year_loss").collect(),
    )


def test_sector_inference_beats_baseline_without_label_leakage(
    spark, sample_dir, staging_of
):
    labelled = (
        models.infer_missing_sector(spark, sample_dir)
        .dropna(subset="stated_sector")
        .toPandas()
    )
    baseline_accuracy = labelled["stated_sector"].value_counts(normalize=True).iloc[0]
    assert (
        labelled["stated_sector"] == labelled["predicted_sector"]
    ).mean() > baseline_accuracy + 0.3

    rows = [
        filing(1, "1", FL=9e3, code_activite="10"),
        filing(2, "2", FL=9e3, FS=8e3, code_activite="20"),
    ]
    predictions_df = sector_guess.infer_missing_sector(
        staging_of(*rows, filing(3, "3", FL=9e3, FS=7e3))
    )
    assert_rows(
        predictions_df.drop("SIREN"), [("10", "20"), ("20", "10"), (None, "20")]
    )


def test_segments_are_compact_and_centroids_are_saved(spark, staging, tmp_path):
    actual = segments.company_segments(staging, f"{tmp_path}/centres").join(
        build_company_profiles(staging), ["SIREN", "year"]
    )
    actual = actual.toPandas()
    features = list(PROFILE_FEATURES)
    centroids = actual.groupby("segment")[features].mean()
    distances = np.linalg.norm(
        actual[features].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(8))
    assert np.allclose(
        actual["distance"], distances[np.arange(len(actual)), actual["segment"]]
    )
    assert (distances.argmin(axis=1) == actual["segment"]).mean() >= 0.95
    assert (actual["distance"] ** 2).sum() <= (
        (actual[features] - actual[features].mean()) ** 2
    ).sum().sum() / 2
    sizes = actual["segment"].value_counts()
    assert_rows(
        spark.read.parquet(f"{tmp_path}/centres"),
        [(i, int(sizes[i]), *centroids.loc[i]) for i in range(8)],
    )


def test_sales_index_matches_least_squares_fit(spark, odd_dir):
    expected = []
    for sector, rows in (
        get_trading_years(tables.staging(spark, odd_dir)).toPandas().groupby("sector")
    ):
        connected_years = {rows["year"].min()}
        for _ in rows["year"].unique():
            connected_years |= set(
                rows["year"][
                    rows["SIREN"].isin(
                        rows["SIREN"][rows["year"].isin(connected_years)]
                    )
                ]
            )
        design = pd.concat(
            [
                pd.get_dummies(rows["year"], drop_first=True),
                pd.get_dummies(rows["SIREN"]),
            ],
            axis=1,
        )
        effects = [
            0,
            *np.linalg.lstsq(design.astype(float), np.log(rows["C_IS_Sales"]))[0],
        ]
        for (year, count), effect in zip(rows.groupby("year").size().items(), effects):
            expected.append(
                (
                    sector,
                    year,
                    count,
                    100 * np.exp(effect) if year in connected_years else None,
                )
            )
    assert_rows(models.like_for_like_index(spark, odd_dir), expected)


def test_sales_index_is_null_for_disconnected_years(staging_of):
    annual_sales = [
        ("1", 2018, 1),
        ("1", 2020, 2),
        ("2", 2020, 50),
        ("2", 2021, 75),
        ("3", 2019, 4),
        ("3", 2022, 4),
    ]
    rows = (
        filing(filing_id, siren, f"{year}1231", FL=1e3 * amount, code_activite="10")
        for filing_id, (siren, year, amount) in enumerate(annual_sales)
    )
    index_df = sales_index.like_for_like_index(staging_of(*rows)).select(
        "year", "sales_index"
    )
    assert_rows(
        index_df, [(2018, 100), (2019, None), (2020, 200), (2021, 300), (2022, None)]
    )


def test_data_entry_error_ranks_among_top_anomalies(staging):
    candidates_df = (
        anomalies.score_filing_anomalies(staging)
        .dropna()
        .join(staging.where("amt_fy > 50000"), "filing_id", "semi")
    )
    target_id = candidates_df.orderBy("score", "filing_id").first().filing_id
    # Inject a data entry error: multiply the wages of the least anomalous filing by 100.
    perturbed_df = staging.withColumn(
        "amt_fy", F.expr(f"if(filing_id = {target_id}, amt_fy * 100, amt_fy)")
    )
    ranked = (
        anomalies.score_filing_anomalies(perturbed_df)
        .orderBy("place")
        .toPandas()
        .set_index("filing_id")
    )
    assert ranked.index.is_unique
    assert list(ranked["place"]) == list(range(1, len(ranked) + 1))
    assert ranked["score"].is_monotonic_decreasing
    assert ranked["place"][target_id] < len(ranked) / 50
    assert ranked["main_signal"][target_id] == "personnel"


@pytest.mark.parametrize(
    ("query", "is_sound"),
    [
        (
            models.estimate_missing_sales,
            "estimated_sales > 0 AND estimated_sales < double('Infinity')",
        ),
        (models.predict_next_year_loss, "loss_probability BETWEEN 0 AND 1"),
        (models.infer_missing_sector, "predicted_sector IS NOT NULL"),
        (
            models.company_segments,
            "segment BETWEEN 0 AND 7 AND distance BETWEEN 0 AND 5",
        ),
        (
            models.filing_anomaly_scores,
            "score >= 0 AND score < double('Infinity') AND main_signal IS NOT NULL",
        ),
    ],
    ids=["sales", "losses", "sectors", "segments", "anomalies"],
)
def test_edge_case_inputs_produce_valid_outputs(spark, odd_dir, query, is_sound):
    assert_rows(query(spark, odd_dir).selectExpr(is_sound).distinct(), [(True,)])


@pytest.mark.parametrize("filings", [0, 1])
def test_models_handle_insufficient_training_data(staging_of, tmp_path, filings):
    staging_df = staging_of(
        *[filing(1, "1", "20221231", FL=5000.0, EE=4000.0, code_activite="10")]
        * filings
    )
    assert_rows(
        sales.estimate_missing_sales(staging_df, f"{tmp_path}/sales").select(
            "estimated_sales"
        ),
        [(4000,)] * filings,
    )
    assert_rows(
        losses.predict_next_year_loss(staging_df, f"{tmp_path}/loss").select(
            "loss_probability"
        ),
        [(0.5,)] * filings,
    )
    assert_rows(
        sector_guess.infer_missing_sector(staging_df).select("predicted_sector"),
        [(None,)] * filings,
    )
    assert_rows(
        segments.company_segments(staging_df, f"{tmp_path}/centres").select(
            "segment", "distance"
        ),
        [(0, 0)] * filings,
    )
    assert_rows(
        anomalies.score_filing_anomalies(staging_df).select("score", "place"),
        [(0, 1)] * filings,
    )
