"""The dashboard's CSV files hold the reports, under their labels and in their order."""

from __future__ import annotations

import csv
import glob

import pytest

from pulsegrid.plans import exports, minutes, reports
from pulsegrid.schemas import DISPLAY_LABELS

REPORTS = {
    "activity_by_weekday": reports.activity_by_weekday,
    "sleep_score_vs_activity": reports.sleep_score_vs_activity,
    "sleep_span_vs_activity": reports.sleep_span_vs_activity,
    "activity_between_weigh_ins": reports.activity_between_weigh_ins,
    "active_intensities": minutes.active_intensities,
}


def written(path):
    """Header and data rows of a CSV folder, its part files in order."""
    header, rows = None, []
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(part, newline="") as file:
            header, *more = csv.reader(file)
        rows += more
    return header, rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_files_hold_the_reports_and_are_counted(spark, request, tmp_path, which):
    tables_dir = request.getfixturevalue(which)
    listed = exports.dashboard_report_exports(spark, tables_dir, str(tmp_path)).collect()
    assert len(listed) == 37
    for report, job in REPORTS.items():
        header, rows = written(tmp_path / report)
        expected = job(spark, tables_dir).collect()
        assert header == DISPLAY_LABELS[report]
        assert len(rows) == len(expected)
        columns = [r for r in listed if r["report"] == report]
        columns.sort(key=lambda r: r["position"])
        assert [tuple(r)[1:] for r in columns] == [
            (at + 1, label, len(expected), sum(row[at] is None for row in expected))
            for at, label in enumerate(header)]
        assert sum(v == "NULL" for row in rows for v in row) == sum(r["missing"] for r in columns)


def test_ordered_reports_keep_their_order(spark, small_dir, tmp_path):
    exports.dashboard_report_exports(spark, small_dir, str(tmp_path))
    days = [int(row[1]) for row in written(tmp_path / "activity_by_weekday")[1]]
    assert days == [row["day_num"] for row in reports.activity_by_weekday(spark, small_dir).collect()]
    intervals = [int(row[0]) for row in written(tmp_path / "activity_between_weigh_ins")[1]]
    assert intervals == [row["id"] for row in reports.activity_between_weigh_ins(spark, small_dir).collect()]
