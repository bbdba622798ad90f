"""Tests for model holdout accuracy, determinism and data leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from portcullis.models import (
    anomalies,
    clusters,
    forecast,
    geography,
    templates,
    verdicts,
)
from portcullis.operators.parsing import get_rejected_lines
from portcullis.queries import learning
from portcullis.sources.tables import Tables
from tests.awkward import COUNTRY_CODES
from tests.support import (
    activity,
    assert_rows_equal,
    at,
    create_export_df,
    create_df,
    log_line,
    packet,
    sql,
)


def test_classifier_is_accurate_on_holdout_set(spark, sample_dir):
    predictions_df = learning.classify_source_behaviour(spark, sample_dir)
    predictions_pdf = predictions_df.toPandas()
    holdout_pdf = predictions_pdf[
        predictions_pdf.held_out.eq(True) & predictions_pdf.verdict.notna()
    ]
    is_correct = holdout_pdf.predicted == holdout_pdf.verdict
    assert predictions_pdf.confidence.between(0, 1).all()
    assert is_correct.mean() >= 0.8
    assert is_correct.groupby(holdout_pdf.verdict).mean().mean() >= 0.8
    metrics = verdicts.compute_holdout_accuracy(predictions_df).first()
    assert (metrics.tested, metrics.accuracy) == (
        len(holdout_pdf),
        pytest.approx(is_correct.mean()),
    )


def test_predictions_are_independent_of_holdout_labels_and_partitioning(
    spark, sample_dir
):
    tables = Tables(spark, sample_dir)
    relabeled_df = tables.source_verdicts.withColumn(
        "verdict", expr("if(held_out, 'other', verdict)")
    )
    assert_rows_equal(
        verdicts.classify_senders(tables.activity.repartition(5), relabeled_df).drop(
            "verdict"
        ),
        verdicts.classify_senders(tables.activity, tables.source_verdicts).drop(
            "verdict"
        ),
    )


@pytest.mark.parametrize(
    ("held_out", "expected"), [(True, (None, None)), (False, ("stray", 1.0))]
)
def test_classifier_handles_single_label(spark, held_out, expected):
    labels_df = create_df(
        spark, "source_verdicts", [("a", "stray", held_out), ("idle", "benign", False)]
    )
    predictions_df = verdicts.classify_senders(
        activity(spark, map(packet, "ab")), labels_df
    )
    assert_rows_equal(predictions_df.select("predicted", "confidence"), [expected] * 2)


def test_clusters_are_compact_and_deterministic(spark, sample_dir):
    packets_df = Tables(spark, sample_dir).activity
    clusters_df = clusters.cluster_senders(packets_df)
    clusters_pdf = clusters_df.toPandas()
    features = np.log1p(clusters_pdf[["packets", "ports", "active_days"]]).join(
        clusters_pdf.accepted_share
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clusters_pdf.cluster_no).mean()
    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[clusters_pdf.index, clusters_pdf.cluster_no]
    assert list(centroids.index) == list(range(6))
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.35 * (features.values**2).sum()
    assert_rows_equal(clusters.cluster_senders(packets_df.repartition(5)), clusters_df)


def test_identical_senders_form_one_cluster(spark):
    clusters_df = clusters.cluster_senders(activity(spark, map(packet, "abc")))
    assert_rows_equal(clusters_df.select("cluster_no"), [(0,)] * 3)


def test_forecast_beats_previous_week_and_mean_baselines(spark, large_dir):
    rows = learning.forecast_hourly_packets(spark, large_dir).collect()
    query = """
        SELECT date_trunc('hour', event_ts) + INTERVAL 7 DAY, count(*) FROM activity GROUP BY 1"""
    previous_week_counts = dict(sql(large_dir, query).fetchall())
    baseline = np.array([previous_week_counts.get(row.hour_start, 0) for row in rows])
    actual, predicted = np.array([(row.actual, row.forecast) for row in rows]).T
    mse_scores = [
        np.mean((estimate - actual) ** 2)
        for estimate in (predicted, baseline, baseline.mean())
    ]
    assert len(rows) == 168
    assert mse_scores[0] < min(mse_scores[1:])


def test_forecast_captures_daily_seasonality_without_leaking_target_week(spark):
    daily_packets = [
        packet(ts=at(days=-day, hours=2)) for day in range(7, 10) for _ in range(3)
    ]
    backtest_df = forecast.backtest_last_week(
        activity(spark, daily_packets + [packet()] * 50)
    )
    expected = [(at(days=-day, hours=2), 0, 3.0) for day in range(7)] + [
        (at(), 50, 0.0)
    ]
    assert_rows_equal(backtest_df.where("actual > 0 OR forecast <> 0"), expected)


def test_forecast_is_robust_to_single_historical_spike(spark):
    hourly_packets = [packet(ts=at(hours=-hour)) for hour in range(1, 3 * 168 + 1)]
    spike_packets = [packet(ts=at(days=-10))] * 5000
    backtest_df = forecast.backtest_last_week(
        activity(spark, hourly_packets + spike_packets)
    )
    assert_rows_equal(backtest_df.select("actual", "forecast"), [(1, 1.0)] * 168)


def test_forecast_captures_weekly_peak(spark):
    hours = [at(hours=-hours_ago) for hours_ago in range(1, 11 * 168 + 1)]
    rows = [
        (ts.date(), ts.hour, 5000 if f"{ts:%a %H}" == "Sun 03" else 100) for ts in hours
    ]
    hourly_df = spark.createDataFrame(
        rows, "event_date date, hour_no int, packets long"
    )
    forecast_df = forecast.forecast_week(hourly_df, at().date())
    assert_rows_equal(forecast_df.where("forecast <> 100"), [(at().date(), 3, 5000.0)])


def test_country_suggestions_are_accurate_on_holdout_set(spark, large_dir):
    holdout_pdf = (
        learning.infer_unresolved_countries(spark, large_dir)
        .where("held_out")
        .toPandas()
    )
    assert len(holdout_pdf) >= 1000
    assert (holdout_pdf.suggested == holdout_pdf.country).mean() >= 0.85


def test_country_suggestions_use_only_training_neighbours(spark):
    training_rows = [
        ("10.0.0.1", "Namibia"),
        *((f"{n}.0.0.1", "United States") for n in (20, 21)),
    ]
    inference_rows = [
        ("10.0.0.5", "Côte d'Ivoire"),
        ("10.9.9.10", None),
        ("99.0.0.1", ""),
        ("bad", None),
    ]
    codes_df = create_df(spark, "country_codes", COUNTRY_CODES)
    assert_rows_equal(
        geography.suggest_countries(
            create_df(spark, "source_lookup", training_rows + inference_rows), codes_df
        ),
        [
            ("10.0.0.5", "Côte d'Ivoire", True, "Namibia"),
            ("10.9.9.10", None, False, "Namibia"),
            ("99.0.0.1", "", False, "United States"),
        ],
    )
    untrained_df = geography.suggest_countries(
        create_df(spark, "source_lookup", inference_rows), codes_df
    )
    assert_rows_equal(untrained_df.select("suggested"), [(None,)] * 3)


def test_anomalous_senders_rank_first(spark):
    history_packets = [
        packet(str(n), dpt=443) for n in range(60) for _ in range(1 + n % 40)
    ]
    scan_packets = [packet("scanner", dpt=1000 + n) for n in range(30)]
    brute_force_packets = [packet("guesser", dpt=22)] * 3
    new_packets = [
        *scan_packets,
        *brute_force_packets,
        packet("usual", dpt=443),
        packet("usual", dpt=443, period="next"),
    ]
    ranked_df = anomalies.rank_anomalous_senders(
        activity(spark, history_packets), activity(spark, new_packets)
    )
    first, second, third = ranked_df.orderBy("place").collect()
    assert (first.source, first.main_signal) == ("scanner", "ports")
    assert (second.source, second.main_signal) == ("guesser", "logins")
    assert (third.source, third.score) == ("usual", 0)


def test_senders_labeled_malicious_score_higher_than_those_labeled_stray(
    spark, sample_dir
):
    tables = Tables(spark, sample_dir)
    is_new = col("period").startswith("Feb")
    ranked_df = anomalies.rank_anomalous_senders(
        *(tables.activity.where(cond) for cond in (~is_new, is_new))
    )
    labeled_pdf = ranked_df.join(tables.source_verdicts, "source").toPandas()
    malicious_scores = labeled_pdf.score[
        labeled_pdf.verdict.isin(["scanner", "guesser"])
    ].values
    stray_scores = labeled_pdf.score[labeled_pdf.verdict == "stray"].values
    assert (malicious_scores[:, None] > stray_scores).mean() >= 0.85


def test_template_discovery_recovers_log_formats(spark):
    # Synthetic messages from other programs, plus packets that the parser rejects.
    prefix = "Sunday, March 10, 2024 1:02:03.4 AM gw"
    sshd_lines = [
        f"{prefix} sshd[{n}]: user {user} left"
        for n, user in enumerate(["ann", "bo", "cy"])
    ]
    dhcp_lines = [f"{prefix} dhcpd[7]: offered 10.0.0.{n} again" for n in range(4)]
    ipv6_lines = [
        log_line("2001:db8::1", hostname="a.test"),
        log_line("2001:db8::2", dpt=None),
    ]
    lines_df = create_export_df(
        spark, [*sshd_lines, *dhcp_lines, *ipv6_lines, "", log_line()]
    )
    prefix_template = "<weekday>, <month> <n>, <n> <n>:<n>:<n>.<n> <am/pm> gw"
    assert_rows_equal(
        templates.discover_templates(get_rejected_lines(lines_df)).drop(
            "file_name", "example"
        ),
        [
            ("no_source", f"{prefix_template} sshd[<*>]: user <*> left", 3, 0.3, 1),
            (
                "no_source",
                f"{prefix_template} dhcpd[<*>]: offered <ipv4> again",
                4,
                0.4,
                4,
            ),
            (
                "ipv6",
                f"{prefix_template} kernel: [<*>]<fields> SRC=<ipv6> <fields>",
                2,
                0.2,
                8,
            ),
            ("bad_timestamp", "", 1, 0.1, 10),
        ],
    )
