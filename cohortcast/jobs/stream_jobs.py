"""Streaming jobs: each reads a source table as a feed, processes what has arrived, and returns
the published result."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import catalog as cat
from cohortcast.jobs import defaults as d
from cohortcast.operators import audience
from cohortcast.sources import tables
from cohortcast.sources.locations import new_output
from cohortcast.streaming import activations, bounces, on_activation
from cohortcast.streaming.feeds import run_available, table_feed


def bounce_stream_suppression(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """The suppression list maintained from the hard-bounce feed."""
    out = output or new_output(spark, "bounce_stream_suppression")
    return bounces.refresh_suppression_list(spark, table_feed(location, "hard_bounces"), out)


def audience_with_published_suppression(
    spark: SparkSession, location: str, run_date: dt.date = d.RUN_DATE, output: str | None = None
) -> DataFrame:
    """Audience of a run date, suppressed by the list the bounce stream publishes, which has one
    row per address however often it bounced."""
    out = output or new_output(spark, "audience_with_published_suppression")
    run_available(bounces.maintain_suppression_list(spark, table_feed(location, "hard_bounces"), out))
    listed = bounces.published_suppression_list(spark, out).select("destination")
    catalog = cat.default_catalog(spark)
    rows = audience.all_segments(replace(tables.load_sources(spark, location), hard_bounces=listed), catalog, run_date)
    names = F.broadcast(catalog.select("segment_id", "segment_name"))
    return rows.join(names, "segment_id").select("run_date", "segment_id", "segment_name", "email", "greeting")


def activation_stream_counts(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Daily live-activation counts by subscription type, maintained from the orders feed."""
    out = output or new_output(spark, "activation_stream_counts")
    return activations.refresh_activation_counts(spark, table_feed(location, "subscription_orders"), out)


def audience_on_activation(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Welcome-step recipients decided as activations arrive on the orders feed."""
    out = output or new_output(spark, "audience_on_activation")
    return on_activation.refresh_planned_audience(
        spark, tables.load_sources(spark, location), cat.default_catalog(spark), table_feed(location, "subscription_orders"), out
    )
