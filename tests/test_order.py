"""Reports with a promised row order return their rows in it."""

from __future__ import annotations

import math

import pytest

from pulsegrid.plans import daily, reports, weight


def most_logs_first(count, *times):
    """Most logs first (unknown counts last), then user, then time."""
    def key(row):
        logs = math.inf if row[count] is None else -row[count]
        user = -math.inf if row["id"] is None else row["id"]
        return logs, user, *(row[name] for name in times)
    return key


ORDERED = {
    "activity_by_weekday": (reports.activity_by_weekday, lambda row: row["day_num"]),
    "weekday_sleep_profile": (daily.weekday_sleep_profile, lambda row: row["day_num"]),
    "weight_log_enriched": (weight.weight_log_enriched, most_logs_first("number_of_logs", "ts")),
    "weight_log_split": (weight.weight_log_split,
                         most_logs_first("number_of_logs", "ts", "time_of_day")),
    "weight_log_clean": (weight.weight_log_clean, most_logs_first("number_of_logs", "ts")),
    "weight_loss_tracker": (weight.weight_loss_tracker, most_logs_first("log_count", "ts")),
}


@pytest.mark.parametrize("name", sorted(ORDERED))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_rows_come_in_order(spark, request, name, which):
    job, key = ORDERED[name]
    keys = [key(row) for row in job(spark, request.getfixturevalue(which)).collect()]
    assert len(keys) > 1
    assert keys == sorted(keys)


def test_weigh_in_report_lists_users_with_most_logs_first(spark, odd_dir):
    logs = {row["id"]: row["number_of_logs"] for row in weight.weight_log_enriched(spark, odd_dir).collect()}
    rows = reports.activity_between_weigh_ins(spark, odd_dir).collect()
    keys = [(-logs[row["id"]], row["id"], row["date"]) for row in rows]
    assert len(keys) > 1
    assert keys == sorted(keys)
