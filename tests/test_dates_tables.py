"""Date parsing over every scraped date value, against a plain-Python parser of the same forms."""

import datetime as dt
import re

import pytest

from postlens.plans import jobs
from tests import bruteforce as bf

FORM = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?")


def parse(text):
    if text is None or text in bf.MARKERS:
        return None
    m = FORM.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        wall = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if off and off != "Z":
        sign = -1 if off[0] == "-" else 1
        oh, om = int(off[1:3]), int(off[4:6])
        if oh > 23 or om > 59:
            return None
        wall -= sign * dt.timedelta(hours=oh, minutes=om)
    return wall


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_date_matches_plain_python(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    raw = bf.load(d, "raw_posts")
    want = {int(r): parse(t) for r, t in zip(raw["row_id"], raw["date"])}
    got = {r.post_id: r.date for r in jobs.parse_date_utc(spark, d).collect()}
    assert got == want
    assert any(v is None for v in got.values()) and any(v is not None for v in got.values())
