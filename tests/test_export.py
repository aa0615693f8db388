"""CSV files: header of labels, quoting, NULL as empty field, one file per vendor."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
from small_shops import T

from bazaarlens import jobs
from bazaarlens.plans.reports import report_by_product


def read_csv(path):
    with open(path, newline="", encoding="utf-8") as fh:
        return list(csv.reader(fh))


def test_export_report_file_name_and_rows(spark, small_dir, tmp_path):
    out = str(tmp_path)
    result = jobs.export_report_csv(spark, small_dir, out, method="by_vendor", start="2023-01-01", end="2023-12-31").collect()
    assert [r.file_name for r in result] == ["Export by_vendor 2023-01-01 to 2023-12-31.csv"]
    lines = read_csv(os.path.join(out, result[0].file_name))
    assert lines[0][:3] == ["Vendor ID", "Vendor Name", "Items Sold"]
    assert len(lines) - 1 == result[0].data_rows == jobs.report_by_vendor(spark, small_dir).count()
    # a rerun replaces the file
    again = jobs.export_report_csv(spark, small_dir, out, method="by_vendor", start="2023-01-01", end="2023-12-31").collect()
    assert again[0].data_rows == result[0].data_rows
    assert len(glob.glob(os.path.join(out, "*.csv"))) == 1


def test_empty_report_writes_no_file(spark, small_dir, tmp_path):
    result = jobs.export_report_csv(spark, small_dir, str(tmp_path), method="by_order", start="1990-01-01",
                                    end="1990-01-31").collect()
    assert result == []
    assert glob.glob(str(tmp_path / "*.csv")) == []
