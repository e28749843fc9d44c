"""Parsing of raw CSV export lines into typed records.

The exports arrive as one row per text line (``file_name``, ``line_no``,
``line``).  Each line is cleaned (one leading byte-order mark, one trailing
carriage return and surrounding spaces or tabs removed), blank and header
lines are skipped, and every other line is either a valid record of its
file's kind or a rejected line with a reason.  Fields are checked with
anchored regular expressions and converted with ``try_cast`` /
``try_make_timestamp_ntz``, so the work stays in Spark's generated code and
an unparsable line never fails the job.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Parsers return (is_valid, value) for one text field.
Parser = Callable[[Column], tuple[Column, Column]]

_DIGITS = r"\A[0-9]+\z"
_SIGNED = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_DATETIME_12H = (r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) "
                 r"([0-9]{1,2}):([0-9]{2}):([0-9]{2}) (AM|PM)\z")


def _missing(f: Column) -> Column:
    return (f == "") | (f == "NULL")


def _optional(parser: Parser) -> Parser:
    def parse(f: Column) -> tuple[Column, Column]:
        ok, value = parser(f)
        return _missing(f) | ok, F.when(~_missing(f), value)
    return parse


def bigint_digits(f: Column) -> tuple[Column, Column]:
    value = f.try_cast("bigint")
    return f.rlike(_DIGITS) & value.isNotNull(), value


def int_digits(f: Column) -> tuple[Column, Column]:
    value = f.try_cast("int")
    return f.rlike(_DIGITS) & value.isNotNull(), value


def int_signed(f: Column) -> tuple[Column, Column]:
    value = f.try_cast("int")
    return f.rlike(_SIGNED) & value.isNotNull(), value


def float_decimal(f: Column) -> tuple[Column, Column]:
    value = f.try_cast("float")
    return f.rlike(_DECIMAL) & value.isNotNull(), value


def boolean_word(f: Column) -> tuple[Column, Column]:
    word = F.lower(f)
    return word.isin("true", "false"), word == "true"


def us_date(f: Column) -> tuple[Column, Column]:
    """month/day/year with one- or two-digit month and day, a real date."""
    part = [F.regexp_extract(f, _DATE, i).try_cast("int") for i in (1, 2, 3)]
    ts = F.try_make_timestamp_ntz(part[2], part[0], part[1], F.lit(0), F.lit(0), F.lit(0))
    value = F.when(f.rlike(_DATE), F.to_date(ts))
    return value.isNotNull(), value


def us_datetime_12h(f: Column) -> tuple[Column, Column]:
    """month/day/year h:mm:ss AM|PM, hour 1-12; 12:00:00 AM is midnight."""
    g = [F.regexp_extract(f, _DATETIME_12H, i) for i in range(1, 8)]
    month, day, year, hour, minute, second = [x.try_cast("int") for x in g[:6]]
    pm = g[6] == "PM"
    hour24 = (hour % 12) + F.when(pm, 12).otherwise(0)
    in_range = hour.between(1, 12) & (minute <= 59) & (second <= 59)
    ts = F.try_make_timestamp_ntz(year, month, day, hour24, minute, second)
    value = F.when(f.rlike(_DATETIME_12H) & in_range, ts)
    return value.isNotNull(), value


@dataclass(frozen=True)
class ExportKind:
    """One export file layout: its name suffix, header and typed fields."""

    name: str
    suffix: str
    header: str
    fields: tuple[tuple[str, Parser], ...]

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.fields]


# The four export layouts: file name suffix, header line and, per field, the
# output column and its parser.
EXPORT_KINDS = {
    "daily_calories": ExportKind(
        "daily_calories", "daily_calories.csv", "Id,ActivityDay,Calories",
        (("id", bigint_digits), ("activity_day", us_date), ("calories", _optional(int_signed)))),
    "daily_steps": ExportKind(
        "daily_steps", "daily_steps.csv", "Id,ActivityDay,StepTotal",
        (("id", bigint_digits), ("activity_day", us_date), ("step_total", _optional(int_signed)))),
    "sleep_day": ExportKind(
        "sleep_day", "sleep_day.csv",
        "Id,SleepDay,TotalSleepRecords,TotalMinutesAsleep,TotalTimeInBed",
        (("id", bigint_digits), ("sleep_day", us_datetime_12h),
         ("total_sleep_records", _optional(int_digits)),
         ("total_minutes_asleep", _optional(int_digits)),
         ("total_time_in_bed", _optional(int_digits)))),
    "weight_log": ExportKind(
        "weight_log", "weight_log.csv", "Id,Date,WeightKg,WeightPounds,Fat,BMI,IsManualReport,LogId",
        (("id", bigint_digits), ("ts", us_datetime_12h), ("weight_kg", _optional(float_decimal)),
         ("weight_pounds", _optional(float_decimal)), ("fat", _optional(int_signed)),
         ("bmi", _optional(float_decimal)), ("is_manual_report", _optional(boolean_word)),
         ("log_id", bigint_digits))),
}


def read_export_files(spark: SparkSession, folder: str, kind: ExportKind) -> DataFrame:
    """file_name and line of the files of one kind, at any depth below ``folder``.

    A file may also be a folder of that name with parts in it, as Spark writes it. Only
    files of the kind are opened. Lines end at a line feed; ``clean_line`` takes care of the rest.
    """
    path = F.col("_metadata.file_path")
    return (spark.read.schema("line string").option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
            .where(path.contains(kind.suffix))
            .select(F.regexp_replace(path, r"/part-[^/]*$", "").alias("file_name"), "line"))


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark, one trailing carriage return, and
    spaces or tabs at both ends."""
    no_bom = F.regexp_replace(line, "\\A\ufeff", "")
    no_cr = F.regexp_replace(no_bom, r"\r\z", "")
    return F.regexp_replace(no_cr, r"\A[ \t]+|[ \t]+\z", "")


def judge_lines(lines: DataFrame, kind: ExportKind) -> DataFrame:
    """Lines of one export kind with ``status`` (skipped, valid or rejected),
    ``reason`` for rejected lines and the typed fields of valid ones.

    ``lines`` has the columns file_name and line, and may have more."""
    mine = lines.where(F.col("file_name").endswith(kind.suffix))
    cleaned = clean_line(F.col("line"))
    fields = F.split(cleaned, ",", -1)
    n = len(kind.fields)
    checks, values = [], []
    for i, (name, parser) in enumerate(kind.fields):
        ok, value = parser(F.try_element_at(fields, F.lit(i + 1)))
        checks.append(ok)
        values.append(value.alias(name))
    right_count = F.size(fields) == n
    all_ok = right_count
    for ok in checks:
        all_ok = all_ok & F.coalesce(ok, F.lit(False))
    skipped = (cleaned == "") | (cleaned == kind.header)
    status = (F.when(skipped, "skipped").when(all_ok, "valid").otherwise("rejected"))
    reason = F.when(~skipped & ~all_ok,
                    F.when(~right_count, "field_count").otherwise("bad_value"))
    typed = [F.when(all_ok & ~skipped, v).alias(name)
             for v, (name, _) in zip(values, kind.fields)]
    return mine.select(*lines.columns,
                       F.lit(kind.name).alias("kind"), status.alias("status"),
                       reason.alias("reason"), *typed)


def valid_records(lines: DataFrame, kind: ExportKind) -> DataFrame:
    """Typed records of the valid lines of one kind, keyed by file and line."""
    judged = judge_lines(lines, kind)
    return (judged.where(F.col("status") == "valid")
            .select("file_name", "line_no", *kind.columns))


def rejected_lines(lines: DataFrame, kinds: list[ExportKind] | None = None) -> DataFrame:
    """Every line that is neither skipped nor valid, with the reason and its
    length in characters."""
    out = None
    for kind in kinds or list(EXPORT_KINDS.values()):
        part = (judge_lines(lines, kind).where(F.col("status") == "rejected")
                .select("line_id", "file_name", "line_no", "reason",
                        F.char_length("line").alias("chars")))
        out = part if out is None else out.unionByName(part)
    return out
