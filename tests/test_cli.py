"""The command-line runner writes a job's result with the requested dates."""

import os
from unitecon.session import build_session


def test_the_cluster_decides_on_master_and_partitions(spark):
    before = spark.sparkContext.master, spark.conf.get("spark.sql.shuffle.partitions")
    session = build_session()
    assert (session.sparkContext.master, session.conf.get("spark.sql.shuffle.partitions")) == before
