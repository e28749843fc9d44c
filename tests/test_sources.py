"""Round trips of the CSV readers and writers, and the line parser's rules on
invented lines."""

from __future__ import annotations

import datetime
import os
import tempfile

from pulsegrid.plans.weight import weight_loss_tracker_of
from pulsegrid.sources import TableSource
from pulsegrid.sources.csv_files import (
    read_daily_calories,
    read_sleep_day,
    read_weight_log,
    read_weight_loss_tracker,
)
from pulsegrid.sources.export_lines import EXPORT_KINDS, judge_lines
from pulsegrid.sources.sinks import write_csv
from tests.compare import assert_same_rows


def _write(lines: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="pulsegrid-csv-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(lines))
    return path


def test_daily_calories_csv(spark):
    # Invented export rows in the daily-calorie layout, with a byte-order mark.
    path = _write(["﻿Id,ActivityDay,Calories\r\n", "7000000001,3/9/2031,2210\r\n",
                   "7000000001,11/2/2031,\r\n"])
    rows = read_daily_calories(spark, path).collect()
    assert [tuple(r) for r in rows] == [(7000000001, datetime.date(2031, 3, 9), 2210),
                                        (7000000001, datetime.date(2031, 11, 2), None)]


def test_sleep_day_and_weight_log_csv(spark):
    # Invented rows: midnight written as 12:00:00 AM, an afternoon weigh-in,
    # an empty fat field and a duplicate sleep record.
    sleep = _write(["Id,SleepDay,TotalSleepRecords,TotalMinutesAsleep,TotalTimeInBed\n",
                    "5,3/9/2031 12:00:00 AM,2,401,433\n", "5,3/9/2031 12:00:00 AM,2,401,433\n"])
    got = [tuple(r) for r in read_sleep_day(spark, sleep).collect()]
    assert got == [(5, datetime.datetime(2031, 3, 9), 2, 401, 433)] * 2
    weight = _write(["Id,Date,WeightKg,WeightPounds,Fat,BMI,IsManualReport,LogId\n",
                     "6,3/10/2031 3:04:05 PM,80.0,176.37,,25.1,False,1930921445000\n",
                     "6,3/11/2031 11:59:59 PM,79.5,175.27,31,24.9,True,1931039999000\n"])
    rows = read_weight_log(spark, weight).collect()
    assert rows[0]["ts"] == datetime.datetime(2031, 3, 10, 15, 4, 5)
    assert rows[0]["fat"] is None and rows[1]["fat"] == 31
    assert rows[0]["is_manual_report"] is False and rows[1]["is_manual_report"] is True


def test_weight_loss_tracker_round_trip(spark, small_dir, odd_dir):
    for tables_dir in (small_dir, odd_dir):
        tracker = weight_loss_tracker_of(TableSource(spark, tables_dir).weight_log_info)
        out = os.path.join(tempfile.mkdtemp(prefix="pulsegrid-rt-"), "csv")
        write_csv(tracker, out, ["Id", "Date", "Weight_pounds", "BMI", "Log_count",
                                 "Weight_Loss_pounds"])
        header = open([os.path.join(out, f) for f in sorted(os.listdir(out))
                       if f.endswith(".csv")][0]).readline().strip()
        assert header == "Id,Date,Weight_pounds,BMI,Log_count,Weight_Loss_pounds"
        back = read_weight_loss_tracker(spark, out)
        assert_same_rows(back.collect(), [tuple(r) for r in tracker.collect()], "round trip")


def _judge(spark, kind: str, lines: list[str]):
    df = spark.createDataFrame([(i, f"sync/{kind}.csv", i + 1, line)
                                for i, line in enumerate(lines)],
                               "line_id bigint, file_name string, line_no int, line string")
    return {r["line_no"]: r for r in judge_lines(df, EXPORT_KINDS[kind]).collect()}


def test_line_rules_daily_calories(spark):
    # Invented lines covering each cleaning and validity rule.
    got = _judge(spark, "daily_calories", [
        "﻿Id,ActivityDay,Calories\r", "", "   \t", "1,3/2/2031,2722", "1,03/02/2031,-5 ",
        "1,3/2/2031,NULL", "1,3/2/2031,", "1,3/2/2031, 12 ", "1,3/2/2031,1,5", "1,2031-03-02,5",
        "1,2/30/2031,5", "１,3/2/2031,5", "1,3/2/2031,n/a", "1,3/2/2031,99999999999",
        "Id,ActivityDay,Calories", "1,3/2/2031,7\r\r"])
    status = {n: (r["status"], r["reason"]) for n, r in got.items()}
    assert status[1] == ("skipped", None) and status[2] == ("skipped", None)
    assert status[3] == ("skipped", None) and status[15] == ("skipped", None)
    assert got[4]["calories"] == 2722 and got[5]["calories"] == -5
    assert got[5]["activity_day"] == datetime.date(2031, 3, 2)
    assert status[6] == ("valid", None) and got[6]["calories"] is None
    assert status[7] == ("valid", None) and got[7]["calories"] is None
    assert status[8] == ("rejected", "bad_value")
    assert status[9] == ("rejected", "field_count")
    for n in (10, 11, 12, 13, 14, 16):
        assert status[n] == ("rejected", "bad_value"), n


def test_line_rules_sleep_and_weight(spark):
    sleep = _judge(spark, "sleep_day", [
        "1,3/2/2031 12:00:00 AM,1,300,320", "1,3/2/2031 12:00:00 PM,,NULL,5",
        "1,3/2/2031 13:00:00 PM,1,2,3", "1,3/2/2031 1:00:60 AM,1,2,3", "1,3/2/2031 1:0:00 AM,1,2,3",
        "1,3/2/2031 1:00:00 am,1,2,3", "1,3/2/2031 1:00:00 AM,-1,2,3"])
    assert sleep[1]["sleep_day"] == datetime.datetime(2031, 3, 2, 0, 0)
    assert sleep[2]["sleep_day"] == datetime.datetime(2031, 3, 2, 12, 0)
    assert sleep[2]["total_sleep_records"] is None and sleep[2]["total_time_in_bed"] == 5
    for n in (3, 4, 5, 6, 7):
        assert sleep[n]["status"] == "rejected", n
    weight = _judge(spark, "weight_log", [
        "7,3/9/2031 8:34:51 AM,97.0978393554688,214.06,,30.57,False,1930811691000",
        "7,3/9/2031 8:34:51 AM,NULL,214.06,20,,TRUE,1930811691000",
        "7,3/9/2031 8:34:51 AM,97.1,２14,,30.57,False,1930811691000",
        "7,3/9/2031 8:34:51 AM,97.1,214,,30.57,yes,1930811691000",
        "7,3/9/2031 8:34:51 AM,97.1,214,,30.57,False,"])
    assert weight[1]["status"] == "valid" and weight[1]["fat"] is None
    assert abs(weight[1]["weight_kg"] - 97.0978393554688) < 1e-5
    assert weight[2]["status"] == "valid" and weight[2]["weight_kg"] is None
    assert weight[2]["is_manual_report"] is True and weight[2]["bmi"] is None
    for n in (3, 4, 5):
        assert weight[n]["status"] == "rejected", n
