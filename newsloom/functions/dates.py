"""Publication-date parsing that matches a warehouse cast to TIMESTAMP (zone ignored).

Accepted texts:

* RFC 822: optional weekday, 1-2 digit day, English month abbreviation (any
  case), 4 or 2 digit year (00-69 mean 20xx, 70-99 mean 19xx), HH:MM or
  HH:MM:SS, optional zone (numeric offset, ``Z`` or a name).
* ISO 8601: ``yyyy-MM-dd`` optionally followed by ``T`` or a space and
  ``HH:MM[:SS[.ffffff]]``, optional zone.
* The words ``now``, ``today``, ``yesterday``, ``tomorrow``, ``epoch`` in any
  case, resolved against the run time.

The written wall-clock time is kept; the zone is never applied. Everything
runs as built-in expressions: the parts are extracted by regex, rebuilt as
canonical ISO text and ``try_cast`` to ``timestamp_ntz``, which rejects
out-of-range fields (month 13, hour 25, 30 February) as NULL.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = (
    "january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november",
    "december",
)
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
ZONES = (
    "z", "utc", "gmt", "ut", "wet", "west", "bst", "ist", "cet", "cest", "eet", "eest", "msk", "jst", "kst", "hkt", "sgt",
    "aest", "aedt", "nzst", "nzdt", "ast", "adt", "est", "edt", "cst", "cdt", "mst", "mdt", "pst", "pdt", "akst", "akdt",
    "hst",
)


def _names(names: tuple[str, ...]) -> str:
    """Full names or their first three letters."""
    return "(?:" + "|".join(f"{n[:3]}(?:{n[3:]})?" for n in names) + ")"


# Day, month name and year in three orders, then dates in numbers.
_GAP = r"[\s,-]+"
_DATE = "|".join([
    rf"\d{{1,2}}{_GAP}{_names(MONTHS)}{_GAP}(?:\d{{4}}|\d{{2}})",
    rf"{_names(MONTHS)}{_GAP}\d{{1,2}}{_GAP}(?:\d{{4}}|\d{{2}})",
    rf"\d{{4}}{_GAP}{_names(MONTHS)}{_GAP}\d{{1,2}}",
    r"\d{4}-\d{1,2}-\d{1,2}", r"\d{4}/\d{1,2}/\d{1,2}", r"\d{8}", r"\d{1,2}/\d{1,2}/\d{4}",
])
# Groups: date, hour, minute, second, fraction, AM or PM. All lower-case.
DATE_TIME = (
    rf"^(?:{_names(WEEKDAYS)}[\s,]+)?({_DATE})"
    r"(?:(?:\s+|t)(\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?\s*(am|pm)?)?"
    rf"(?:\s*(?:{'|'.join(ZONES)}|[+-]\d{{2}}(?::?\d{{2}})?))?$"
)


def ts_literal(ts: datetime | Column) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime, independent of the session zone; a column stays as it is."""
    if isinstance(ts, Column):
        return ts
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def iso_column(ts: datetime | Column) -> Column:
    """The ISO text of a run time; a column's values must have whole seconds."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss") if isinstance(ts, Column) else F.lit(iso_text(ts))


def iso_text(ts: datetime) -> str:
    """ISO text of a run time: seconds, plus ``.ffffff`` only when microseconds are non-zero."""
    return ts.isoformat(timespec="microseconds" if ts.microsecond else "seconds")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _timestamp_text(groups: Column, fields: Column) -> Column:
    """ISO text from the groups of ``DATE_TIME`` and its date's three fields; impossible values stay as they are."""
    one, two, three = fields[0], fields[1], fields[2]
    number = lambda x: x.try_cast("int")
    # A month's name can have four letters, but no digits.
    year_first = one.rlike(r"^\d{4}$")
    # The year comes first or last; the month is a name, or the first of what is left.
    first, second = F.when(year_first, two).otherwise(one), F.when(year_first, three).otherwise(two)
    year = F.when(year_first, one).otherwise(three)
    name_second = second.rlike("^[a-z]")
    month, day = F.when(name_second, second).otherwise(first), F.when(name_second, first).otherwise(second)
    names = F.array(*[F.lit(m[:3]) for m in MONTHS])
    month_no = F.when(month.rlike("^[a-z]"), F.array_position(names, F.substring(month, 1, 3)).cast("int"))
    century = F.when(F.length(year) == 4, 0).when(number(year) < 70, 2000).otherwise(1900)
    hour, half = F.coalesce(number(groups[1]), F.lit(0)), groups[5]
    hour = (
        F.when(half == "", hour).when((hour < 1) | (hour > 12), 99)  # no such hour before or after noon
        .otherwise(hour % 12 + F.when(half == "pm", 12).otherwise(0))
    )
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d.%s", number(year) + century, F.coalesce(month_no, number(month)), number(day), hour,
        F.coalesce(number(groups[2]), F.lit(0)), F.coalesce(number(groups[3]), F.lit(0)), F.rpad(groups[4], 6, "0"),
    )


def parse_pubdate(c: Column, run_ts: datetime | Column) -> Column:
    """Parse date text to ``timestamp_ntz``; NULL when the text is NULL or unparseable.

    Accepts a date in any of the usual orders, with a weekday before it and a
    time and zone behind it; weekday and zone are ignored.
    """
    run = ts_literal(run_ts)
    midnight = F.date_trunc("day", run).cast("timestamp_ntz")

    def of_groups(groups: Column) -> Column:
        # Eight digits without a separator are a year, month and day.
        spaced = F.regexp_replace(groups[0], r"^(\d{4})(\d{2})(\d{2})$", "$1-$2-$3")
        text = _bound(F.split(spaced, r"[\s,/-]+"), lambda fields: _timestamp_text(groups, fields))
        return F.when(F.size(groups) == 6, text.try_cast("timestamp_ntz"))

    def of_text(t: Column) -> Column:
        # One match gives all groups; other texts stay whole and have too few.
        found = F.regexp_replace(t, DATE_TIME, "\x01".join(f"${i}" for i in range(1, 7)))
        return (
            F.when(t == "now", run).when(t == "today", midnight)
            .when(t == "yesterday", midnight - F.expr("INTERVAL 1 DAY"))
            .when(t == "tomorrow", midnight + F.expr("INTERVAL 1 DAY"))
            .when(t == "epoch", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
            .otherwise(_bound(F.split(found, "\x01"), of_groups))
        )

    return _bound(F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")), of_text)


def pubdate_valid(c: Column, parsed: Column) -> Column:
    """A date text is valid when it is NULL or parses."""
    return c.isNull() | parsed.isNotNull()
