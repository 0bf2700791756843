"""Results do not depend on how the source files are split."""

import os

import pytest

from tests.support import compare_rows, scale_dir, spark_rows
from unitecon.plans import acquisition_jobs, merchant_jobs
from unitecon.sources.schemas import SOURCE_NAMES

SOURCE = scale_dir("sf0.01")


@pytest.fixture(scope="module")
def split_sources(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("split"))
    for name in SOURCE_NAMES:
        (spark.read.parquet(os.path.join(SOURCE, f"{name}.parquet")).repartition(7)
         .write.parquet(os.path.join(folder, f"{name}.parquet")))
    return folder


@pytest.mark.parametrize("job", [
    merchant_jobs.monthly_drivers,
    acquisition_jobs.bdr_cost_allocation,
    acquisition_jobs.merchant_unit_economics,
])
def test_same_result_from_split_files(spark, split_sources, job):
    assert compare_rows(spark_rows(job(spark, SOURCE)), spark_rows(job(spark, split_sources))) is None
