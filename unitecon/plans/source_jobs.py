"""Source jobs: typed scan and data-quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitecon.config import Config
from unitecon.sources import Sources, checks


def source_scan(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Typed load of all twelve sources with a row count per table."""
    return checks.source_scan(Sources(spark, source_dir))


def source_quality_checks(spark: SparkSession, source_dir: str, cfg: Config | None = None) -> DataFrame:
    """Null keys, repeated keys, repeated rows and dangling references."""
    return checks.source_quality_checks(Sources(spark, source_dir))
