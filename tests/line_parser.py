"""A plain per-line Python reading of the feed rules, used as a brute-force oracle
for the Spark parsers. It shares no code with the library."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

TIME = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\.(\d{1,6})")
DATE = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})")
DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")
INTEGER = re.compile(r"[ \t\n\x0b\f\r]*[+-]?\d+[ \t\n\x0b\f\r]*")
LIMITS = {"bigint": 2**63, "int": 2**31}
SIX = Decimal("0.000001")


def parse_time(text):
    m = TIME.fullmatch(text) if isinstance(text, str) else None
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int(frac.ljust(6, "0")))
    except ValueError:
        return None


def parse_date(text):
    m = DATE.fullmatch(text) if isinstance(text, str) else None
    if not m:
        return None
    try:
        return dt.date(*(int(g) for g in m.groups()))
    except ValueError:
        return None


def fit_price(value):
    try:
        rounded = value.quantize(SIX, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return rounded if abs(rounded) < Decimal(10) ** 12 else None


def price_text(text):
    if not isinstance(text, str) or not DECIMAL.fullmatch(text):
        return None
    return fit_price(Decimal(text))


def int_text(text, kind):
    if not isinstance(text, str) or not INTEGER.fullmatch(text):
        return None
    value = int(text.strip(" \t\n\x0b\f\r"))
    return value if -LIMITS[kind] <= value < LIMITS[kind] else None


def _row(rec_type, trade_dt, symbol, event_tm, seq, exchange, price, size, ask, ask_size):
    return {
        "partition": rec_type, "rec_type": rec_type, "trade_dt": trade_dt, "symbol": symbol,
        "event_tm": event_tm, "event_seq_nb": seq, "exchange": exchange,
        "trade_price": price if rec_type == "T" else None, "trade_size": size if rec_type == "T" else None,
        "bid_price": price if rec_type == "Q" else None, "bid_size": size if rec_type == "Q" else None,
        "ask_price": ask if rec_type == "Q" else None, "ask_size": ask_size if rec_type == "Q" else None,
        "raw_line": None, "reject_reason": None,
    }


def _bad(line, reason):
    row = _row(None, None, None, None, None, None, None, None, None, None)
    row.update(partition="B", raw_line=line, reject_reason=reason)
    return row


def _check(line, rec_type, trade_dt, symbol, event_tm, seq, exchange, price, size, ask, ask_size):
    needed = [trade_dt, event_tm, seq, price, size] + ([ask, ask_size] if rec_type == "Q" else [])
    texts_ok = isinstance(symbol, str) and isinstance(exchange, str)
    if any(v is None for v in needed) or not texts_ok:
        return _bad(line, "bad_field")
    return _row(rec_type, trade_dt, symbol, event_tm, seq, exchange, price, size, ask, ask_size)


def parse_csv_line(line):
    f = line.split(",")

    def get(i):
        return f[i] if i < len(f) else None

    rec_type = get(2)
    if rec_type not in ("T", "Q"):
        return _bad(line, "unknown_type")
    send = parse_time(get(1))
    return _check(
        line, rec_type, send.date() if send else None, get(3), parse_time(get(4)), int_text(get(5), "bigint"),
        get(6), price_text(get(7)), int_text(get(8), "int"), price_text(get(9)), int_text(get(10), "int"),
    )


def _json_int(value, kind):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, str):
        return int_text(value, kind)
    if isinstance(value, (int, Decimal)):
        if isinstance(value, Decimal) and not value.is_finite():
            return None
        n = int(value)
        return n if -LIMITS[kind] <= n < LIMITS[kind] else None
    return None


def _json_price(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, str):
        return price_text(value)
    if isinstance(value, int):
        return fit_price(Decimal(value))
    if isinstance(value, Decimal) and value.is_finite():
        return fit_price(value)
    return None


def parse_json_line(line):
    try:
        doc = json.loads(line, parse_float=Decimal, parse_constant=lambda c: float(c))
    except (ValueError, RecursionError):
        return _bad(line, "malformed_json")
    if not isinstance(doc, dict):
        return _bad(line, "malformed_json")
    rec_type = doc.get("event_type")
    if rec_type not in ("T", "Q") or not isinstance(rec_type, str):
        return _bad(line, "unknown_type")

    def text(key):
        return doc.get(key) if isinstance(doc.get(key), str) else None

    is_t = rec_type == "T"
    return _check(
        line, rec_type, parse_date(text("trade_dt")), text("symbol"), parse_time(text("event_tm")),
        _json_int(doc.get("event_seq_nb"), "bigint"), text("exchange"),
        _json_price(doc.get("price" if is_t else "bid_pr")), _json_int(doc.get("size" if is_t else "bid_size"), "int"),
        _json_price(doc.get("ask_pr")), _json_int(doc.get("ask_size"), "int"),
    )
