"""Streaming jobs over tables that are folders of several files."""

import os

import pyarrow.parquet as pq
import pytest

from meterbook import jobs

TABLES = ("usage_lines", "reseller_lines", "file_arrivals", "later_arrivals")
JOBS = (
    "file_landing_stream",
    "landing_daily_audit",
    "streaming_delivery_reports",
    "streaming_instance_report",
    "streaming_late_usage_watermark",
    "streaming_reseller_lookup",
    "streaming_usage_totals",
)


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory) -> str:
    """The smallest tables, each as a folder of three files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in TABLES:
        table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
        os.mkdir(f"{root}/{name}.parquet")
        step = -(-table.num_rows // 3)
        for i in range(3):
            pq.write_table(table.slice(i * step, step), f"{root}/{name}.parquet/part-{i}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS)
def test_folder_of_files_streams_like_one_file(spark, data_root, folders, job):
    run = getattr(jobs, job)
    one, several = run(spark, f"{data_root}/sf0.001"), run(spark, folders)
    assert one.count() == several.count() > 0
    assert one.exceptAll(several).isEmpty()
