"""Plain-Python statements of the record rules, used as brute-force checks in tests."""

import datetime as dt
import json
import math
import re

BAR_FIELDS = ("ticker", "date", "open", "high", "low", "close", "volume", "ingested_at")
NEWS_FIELDS = ("ticker", "title", "description", "url", "published_at", "source", "author",
               "ingested_at")
ISO = re.compile(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)(Z|z|[+-]\d{2}(:?\d{2})?)?")


def parse_object(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def calendar_date(x):
    if not (isinstance(x, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", x)):
        return None
    try:
        return dt.date.fromisoformat(x)
    except ValueError:
        return None


def wall_clock(x):
    if not isinstance(x, str):
        return None
    m = ISO.fullmatch(x)
    if not m:
        return None
    clock = m.group(2) if m.group(3) else m.group(2) + ":00"
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)}T{clock}")
    except ValueError:
        return None


def bar_reason(text):
    o = parse_object(text)
    if o is None:
        return "bad_json"
    if any(k not in o for k in BAR_FIELDS):
        return "missing_field"
    ticker = o["ticker"] if isinstance(o["ticker"], str) else None
    if not ticker:
        return "missing_ticker"
    if calendar_date(o["date"]) is None:
        return "bad_date"
    for p in ("open", "high", "low", "close"):
        if not is_number(o[p]) or math.isnan(o[p]):
            return "missing_price"
    if not (isinstance(o["volume"], int) and not isinstance(o["volume"], bool)):
        return "bad_volume"
    if len(ticker) > 10:
        return "too_long"
    return None


def news_reason(text):
    o = parse_object(text)
    if o is None:
        return "bad_json"
    if any(k not in o for k in NEWS_FIELDS):
        return "missing_field"
    s = {k: (o[k] if isinstance(o[k], str) else None) for k in NEWS_FIELDS}
    if not s["url"] or not s["ticker"]:
        return "missing_key"
    if o["published_at"] is not None and wall_clock(o["published_at"]) is None:
        return "bad_timestamp"
    if (len(s["ticker"]) > 10 or len(s["url"]) > 500 or (s["source"] and len(s["source"]) > 100)
            or (s["author"] and len(s["author"]) > 200)):
        return "too_long"
    return None
