"""A plain-Python, row-at-a-time statement of the telemetry contract.

Tests compare the Spark gate with this independent version on whole tables. It
shares no code with the engine: parsing uses Python's ``json`` module and times
are built with ``datetime`` and ``Decimal``.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal, InvalidOperation

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
NON_FINITE = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)
ISO = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
MIN_US = -62_135_596_800_000_000
MAX_US = 253_402_300_799_999_999
FIELDS = ("device_id", "timestamp", "temperature", "humidity")
RANGES = {"temperature": (-50.0, 100.0), "humidity": (0.0, 100.0)}


class _Reject(ValueError):
    pass


def _no_constants(name):
    raise _Reject(name)


def parse(value):
    """The body as a dict when it is one UTF-8 JSON object, else None."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text, parse_constant=_no_constants, parse_float=Decimal)
    except (UnicodeDecodeError, ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, Decimal, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def as_double(v):
    k = kind(v)
    if k == "boolean":
        return 1.0 if v else 0.0
    if k == "number":
        try:
            return float(v)
        except OverflowError:
            return math.copysign(math.inf, v)
    if k == "string":
        if DECIMAL.fullmatch(v):
            return float(v)
        if NON_FINITE.fullmatch(v):
            low = v.lower().lstrip("+-")
            if low == "nan":
                return math.nan
            return -math.inf if v.startswith("-") else math.inf
    return None


def _epoch(text):
    try:
        d = Decimal(text)
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    us = math.floor(d * (1000 if abs(d) > Decimal(20_000_000_000) else 1_000_000))
    if us < MIN_US or us > MAX_US:
        return None
    return EPOCH + dt.timedelta(microseconds=us)


def as_timestamp(v):
    k = kind(v)
    if k == "number":
        return _epoch(str(v))
    if k != "string":
        return None
    if DECIMAL.fullmatch(v):
        return _epoch(v)
    m = ISO.fullmatch(v)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        tz = dt.timezone.utc
        if zone and zone != "Z":
            sign = -1 if zone[0] == "-" else 1
            off = dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
            if off > dt.timedelta(hours=18):
                return None
            tz = dt.timezone(sign * off)
        local = dt.datetime(
            int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
            int((frac or "0").ljust(6, "0")), tzinfo=tz,
        )
        out = local.astimezone(dt.timezone.utc)
    except (ValueError, OverflowError):
        return None
    us = (out - EPOCH) // dt.timedelta(microseconds=1)
    if us < MIN_US or us > MAX_US:
        return None
    return out


def validate(value):
    """(error_codes, values) for one message body, by the contract's rules."""
    obj = parse(value)
    if obj is None:
        return ["payload:malformed_payload"], {}
    codes, values = [], {}
    for f in FIELDS:
        if f not in obj:
            codes.append(f"{f}:missing")
            continue
        v = obj[f]
        if f == "device_id":
            coerced = v if isinstance(v, str) else None
        elif f == "timestamp":
            coerced = as_timestamp(v)
        else:
            coerced = as_double(v)
        if coerced is None:
            codes.append(f"{f}:invalid_type")
            continue
        if f in RANGES:
            lo, hi = RANGES[f]
            if not (lo <= coerced <= hi):
                codes.append(f"{f}:out_of_range")
                continue
        values[f] = coerced
    return codes, values


def dead_letter_device(value):
    obj = parse(value)
    if obj is None or "device_id" not in obj:
        return "UNKNOWN"
    v = obj["device_id"]
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)
