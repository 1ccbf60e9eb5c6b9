"""Tests that an export spreads a report's few large files across tasks, regardless of session config."""

import pyarrow as pa
import pyarrow.parquet as pq

from pagepivot.plans.export import refresh_export
from pagepivot.runtime import configured
from pagepivot.schemas import REPORT_SCHEMA
from pagepivot.sources import csv_files
from tests.support import HOUR, max_partition_rows

OPEN_COST = "spark.sql.files.openCostInBytes"


def test_large_files_are_read_into_separate_partitions(spark, tmp_path, monkeypatch):
    def export_spy(df, *args, original=csv_files.export_snapshots):
        max_partition_sizes.append(max_partition_rows(df.filter("length(text) > 0")))
        return original(df, *args)

    (tmp_path / "report").mkdir()
    for index, texts in enumerate([["x" * 100_000] * 20] * 4 + [[""]] * 20):
        rows = [
            {"url": str(index), "insert_time": HOUR, "text": text} for text in texts
        ]
        file = tmp_path / "report" / f"{index}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows), file, compression="none", use_dictionary=False
        )

    max_partition_sizes = []
    monkeypatch.setattr(csv_files, "export_snapshots", export_spy)
    with configured(spark, {"spark.sql.files.minPartitionNum": "4", OPEN_COST: "4m"}):
        spark.conf.unset(OPEN_COST)
        report = spark.read.schema(REPORT_SCHEMA).parquet(f"{tmp_path}/report")
        refresh_export(report, report, f"{tmp_path}/csv")
    assert max_partition_sizes == [20]
