"""Ingest jobs: the validated, typed and ordered app event table, and the typed
listing table read from tab-separated text."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from kiln.plans import listings as L
from kiln.session import output_path
from kiln.sources.ingest import ingest_events


def _digest(root: str) -> str:
    return hashlib.sha1(root.encode()).hexdigest()[:12]


def action_log_ingest(spark, root):
    """Validate the raw app events of ``root``, quarantine bad rows with their reason and
    write the typed event table partitioned by month; returns the written events."""
    out = output_path(spark, "action_log", _digest(root))
    events, _ = ingest_events(spark, f"{root.rstrip('/')}/user_actions.parquet", out)
    return events.select("userid", "action_type", "action_time", "ts", "pos")


def listing_ingest(spark: SparkSession, tsv_path: str, out_path: str) -> DataFrame:
    """The typed listing table written from the tab-separated listing file at ``tsv_path``."""
    return L.ingest_listings(spark, tsv_path, out_path)
