"""Queries that train a model and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from portcullis.models import (
    anomalies,
    clusters,
    forecast,
    geography,
    templates,
    verdicts,
)
from portcullis.operators.parsing import parse_packets, get_rejected_lines
from portcullis.sources.tables import Tables


def classify_source_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on analyst verdicts and label each source based on its traffic."""
    tables = Tables(spark, data_dir)
    return verdicts.classify_senders(tables.activity, tables.source_verdicts)


def cluster_source_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sources into six behavioural clusters using unsupervised learning."""
    return clusters.cluster_senders(Tables(spark, data_dir).activity)


def forecast_hourly_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's hourly packet counts from prior weeks, alongside the actuals."""
    return forecast.backtest_last_week(Tables(spark, data_dir).activity)


def infer_unresolved_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a country for the addresses that the registry could not resolve."""
    tables = Tables(spark, data_dir)
    return geography.suggest_countries(tables.source_lookup, tables.country_codes)


def score_unusual_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sources in the exports by anomaly score, using the history as the baseline."""
    tables = Tables(spark, data_dir)
    return anomalies.rank_anomalous_senders(
        tables.activity, parse_packets(tables.export_lines)
    )


def discover_reject_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring templates in rejected lines to identify log formats the parser misses."""
    return templates.discover_templates(
        get_rejected_lines(Tables(spark, data_dir).export_lines)
    )
