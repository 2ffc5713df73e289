"""Evaluate the models on held-out data."""

import math

import numpy as np
import pytest

from ledgerstar.plans.models import article_family, lead_time
from ledgerstar.plans.models.forecast import forecast_family_sales
from ledgerstar.plans.models.registry import load_model
from ledgerstar.plans.models.segments import RFM_COLUMNS, segment_customers
from ledgerstar.sources.lake import Lake
from ledgerstar.sources.literals import create_literal_df
from tests.support import make_line, collect_sorted, write_source


def test_article_family_model_meets_holdout_accuracy_threshold(
    spark, medium_source, lake_dir
):
    articles = article_family.predict_article_family(
        spark, medium_source, lake_dir
    ).collect()
    is_correct = [
        row.predicted_family == row.known_family
        for row in articles
        if row.split == "test"
    ]
    train_labels = {row.known_family for row in articles if row.split == "train"}
    assert len(is_correct) >= 150 and np.mean(is_correct) >= 0.7
    assert all(
        row.predicted_family in train_labels and 0 <= row.confidence <= 1
        for row in articles
    )

    model = load_model(Lake(spark, lake_dir), article_family.MODEL)
    unseen_df = create_literal_df(
        spark,
        [(None, None), ("never seen", "-3")],
        "ar_design string, ar_prixach string",
    )
    assert {
        row.predicted_family
        for row in article_family.score_articles(model, unseen_df).collect()
    } <= train_labels


def test_article_family_training_excludes_test_labels(spark, tmp_path):
    families = [{"fa_codefamille": code} for code in ("TRAINED", "HIDDEN")]
    articles = [
        {"row_no": 1, "ar_ref": "A", "ar_design": "JOINT", "fa_codefamille": "TRAINED"},
        {"row_no": -5, "ar_ref": "B", "ar_design": "TUBE", "fa_codefamille": "HIDDEN"},
        {"row_no": 6, "ar_ref": "C", "fa_codefamille": "trained"},
    ]
    predictions_df = article_family.predict_article_family(
        spark, write_source(tmp_path / "some", f_article=articles, f_famille=families)
    )
    assert collect_sorted(predictions_df, "ar_ref", "split", "predicted_family") == [
        ("A", "train", "TRAINED"),
        ("B", "test", "TRAINED"),
        ("C", "unlabelled", "TRAINED"),
    ]
    untrained_df = article_family.predict_article_family(
        spark, write_source(tmp_path / "none", f_article=articles)
    )
    assert set(collect_sorted(untrained_df, "predicted_family", "confidence")) == {
        (None, None)
    }


def test_lead_time_model_beats_constant_baseline_on_holdout_year(
    spark, medium_source, lake_dir
):
    actual, predicted = np.array(
        collect_sorted(
            lead_time.predict_lead_time(spark, medium_source, lake_dir).drop("dl_no")
        )
    ).T
    assert len(actual) >= 1000
    assert (
        np.abs(predicted - actual).mean()
        <= 0.7 * np.abs(np.median(actual) - actual).mean()
    )

    model = load_model(Lake(spark, lake_dir), lead_time.MODEL)
    schema = "code_famille string, ordered timestamp_ntz, quantity double"
    unseen_df = create_literal_df(
        spark, [(None, None, None), ("NEW", None, -1e300)], schema
    )
    assert all(
        0 <= row.predicted_days <= 365
        for row in lead_time.score_orders(model, unseen_df).collect()
    )


def test_lead_time_model_trains_only_on_orders_before_cutoff(spark, tmp_path):
    train_line = make_line(1, dl_datebc="2023-12-31", dl_datebl="2024-01-10")
    holdout_lines = [
        make_line(2, dl_datebc="2024-01-01 18:00:00", dl_datebl="2024-03-01"),
        make_line(3, dl_datebc="2024-01-02", dl_datebl="2024-01-01"),
    ]
    predictions_df = lead_time.predict_lead_time(
        spark, write_source(tmp_path / "some", f_docligne=[train_line, *holdout_lines])
    )
    assert collect_sorted(predictions_df) == [(2, 60, 10.0)]
    untrained_df = lead_time.predict_lead_time(
        spark, write_source(tmp_path / "none", f_docligne=holdout_lines)
    )
    assert collect_sorted(untrained_df) == [(2, 60, None)]


def test_segments_are_compact_and_non_empty(spark, medium_source):
    customers = np.array(
        collect_sorted(
            segment_customers(spark, medium_source), *RFM_COLUMNS, "segment"
        ),
        dtype=float,
    )
    log_rfm = np.log1p(customers[:, :3].clip(min=0))
    segments = customers[:, 3].astype(int) - 1
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()


def test_customers_with_identical_rfm_share_a_segment(spark, tmp_path):
    same_rfm_lines = [
        make_line(n, ct_num=f"C{n}", do_date="0001-01-01", dl_montantht="-5")
        for n in (1, 2)
    ]
    source = write_source(
        tmp_path, f_docligne=[*same_rfm_lines, make_line(3, ct_num="C3", do_date="xx")]
    )
    assert collect_sorted(segment_customers(spark, source)) == [
        ("C1", 0, 1, -5, 1),
        ("C2", 0, 1, -5, 1),
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, medium_source):
    monthly_rows = collect_sorted(
        forecast_family_sales(spark, medium_source), "actual", "last_year", "forecast"
    )
    actual, last_year, forecast = np.array(monthly_rows, dtype=float).T
    assert np.abs(forecast - actual).sum() <= 0.9 * np.abs(last_year - actual).sum()


def test_forecast_year_is_excluded_from_training(spark, tmp_path):
    articles = [{"ar_ref": code, "fa_codefamille": code} for code in ("OLD", "NEW")]
    train_sales = [
        (f"{year}-{month:02d}-15", "OLD", "100")
        for year in range(2019, 2024)
        for month in range(1, 13)
    ]
    other_sales = [
        ("2024-03-01", "OLD", "9999"),
        ("2024-03-01", "NEW", "5"),
        ("2018-03-01", "OLD", "7"),
        ("xx", "OLD", "1"),
    ]
    sales = train_sales + other_sales
    lines = [
        make_line(n, do_date=day, ar_ref=article, dl_montantht=amount)
        for n, (day, article, amount) in enumerate(sales)
    ]
    monthly_rows = forecast_family_sales(
        spark, write_source(tmp_path, f_docligne=lines, f_article=articles)
    ).collect()
    assert len(monthly_rows) == 24 and all(
        math.isfinite(row.forecast) for row in monthly_rows
    )
    march_rows = sorted(tuple(row) for row in monthly_rows if row.mois == 3)
    assert march_rows == [
        ("NEW", 3, 5, 0, 0.0),
        ("OLD", 3, 9999, 100, pytest.approx(100)),
    ]
