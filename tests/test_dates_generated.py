"""Publication-date parsing on generated texts, with expected values computed from their parts."""

import calendar
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsloom.functions.dates import parse_pubdate

RUN = datetime(2025, 3, 10, 14, 30, 5)
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
ZONES = ["", " GMT", " UTC", " EST", " Z", " +0000", " -0500", " +05:30", "Z", "+02"]


def _valid(y, mo, d, h, mi, s):
    return 1 <= mo <= 12 and 1 <= d <= calendar.monthrange(y, mo)[1] and h <= 23 and mi <= 59 and s <= 59


@st.composite
def rfc822(draw):
    day = draw(st.integers(1, 31))
    mo = draw(st.integers(1, 12))
    year = draw(st.integers(1950, 2099))
    two_digit = draw(st.booleans())
    h, mi = draw(st.integers(0, 25)), draw(st.integers(0, 59))
    with_sec = draw(st.booleans())
    s = draw(st.integers(0, 59)) if with_sec else 0
    name = MONTHS[mo - 1]
    name = draw(st.sampled_from([name, name.lower(), name.upper()]))
    weekday = draw(st.sampled_from(["", "Mon, ", "Sun,", "Thursday, "]))
    ytext = f"{year % 100:02d}" if two_digit else str(year)
    if two_digit:
        year = 2000 + year % 100 if year % 100 < 70 else 1900 + year % 100
    dtext = draw(st.sampled_from([str(day), f"{day:02d}"]))
    ttext = f"{h:02d}:{mi:02d}" + (f":{s:02d}" if with_sec else "")
    text = f"{weekday}{dtext} {name} {ytext} {ttext}{draw(st.sampled_from(ZONES))}"
    expected = datetime(year, mo, day, h, mi, s) if _valid(year, mo, day, h, mi, s) else None
    return text, expected


@st.composite
def iso8601(draw):
    y, mo, d = draw(st.integers(1900, 2100)), draw(st.integers(1, 13)), draw(st.integers(1, 31))
    form = draw(st.sampled_from(["date", "minutes", "seconds", "fraction"]))
    h, mi, s = draw(st.integers(0, 24)), draw(st.integers(0, 59)), draw(st.integers(0, 59))
    digits = draw(st.integers(1, 6))
    frac = draw(st.integers(0, 10 ** digits - 1))
    text = f"{y:04d}-{mo:02d}-{d:02d}"
    micro = 0
    if form != "date":
        text += draw(st.sampled_from(["T", " "])) + f"{h:02d}:{mi:02d}"
    if form in ("seconds", "fraction"):
        text += f":{s:02d}"
    if form == "fraction":
        ftext = f"{frac:0{digits}d}"
        text += "." + ftext
        micro = int(ftext.ljust(6, "0"))
    if form == "date":
        h = mi = s = 0
    elif form == "minutes":
        s = 0
    text += draw(st.sampled_from(["", "Z", "+02:00", "-0800", " UTC"]))
    expected = datetime(y, mo, d, h, mi, s, micro) if _valid(y, mo, d, h, mi, s) else None
    return text, expected


junk = st.sampled_from([("", None), ("N/A", None), ("2024", None), ("15 Foo 2024 10:00", None),
                        ("Today", datetime(2025, 3, 10)), ("tomorrow", datetime(2025, 3, 11)),
                        ("EPOCH", datetime(1970, 1, 1)), ("now", RUN)])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(cases=st.lists(st.one_of(rfc822(), iso8601(), junk), min_size=50, max_size=120))
def test_generated_dates(spark, cases):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, d string")
    got = {r.i: r.t for r in df.select("i", parse_pubdate(F.col("d"), RUN).alias("t")).collect()}
    for i, (text, expected) in enumerate(cases):
        assert got[i] == expected, (text, got[i], expected)
