"""A direct Python statement of the JSON person payload rules, for brute-force checks."""

import json
import re
from datetime import datetime, timedelta, timezone

FIELDS = ["firstName", "lastName", "birthDate", "city", "ipAddress"]
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MONTHS = {m: i + 1 for i, m in enumerate("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split())}


def _birth_ms(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if not isinstance(v, str):
        return None
    if re.fullmatch(r"[+-]?[0-9]+", v):
        return int(v) if abs(int(v)) <= 9_223_372_036_854_775 else None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})?", v)
    if m:
        y, mo, d, h, mi, s = map(int, m.groups()[:6])
        frac = m.group(7)
        off = m.group(8)
        try:
            t = datetime(y, mo, d, h, mi, s, tzinfo=timezone.utc)
        except ValueError:
            return None
        minutes = 0
        if off and off != "Z":
            sign = -1 if off[0] == "-" else 1
            digits = off[1:].replace(":", "")
            minutes = sign * (int(digits[:2]) * 60 + int(digits[2:]))
        ms = int((t - EPOCH) / timedelta(milliseconds=1)) - minutes * 60000
        if frac:
            ms += int((frac[1:] + "000")[:3])
        return ms
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", v)
    if m:
        try:
            t = datetime(*map(int, m.groups()), tzinfo=timezone.utc)
        except ValueError:
            return None
        return int((t - EPOCH) / timedelta(milliseconds=1))
    m = re.fullmatch(r"[A-Z][a-z]{2}, (\d{1,2}) ([A-Z][a-z]{2}) (\d{4}) (\d{2}):(\d{2}):(\d{2}) GMT", v)
    if m and m.group(2) in MONTHS:
        try:
            t = datetime(int(m.group(3)), MONTHS[m.group(2)], int(m.group(1)), int(m.group(4)), int(m.group(5)), int(m.group(6)), tzinfo=timezone.utc)
        except ValueError:
            return None
        return int((t - EPOCH) / timedelta(milliseconds=1))
    return None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def decode(value):
    """(reason, fields) of a payload; reason None means valid."""
    if value is None:
        return "null_value", None
    text = value.decode("utf-8", "replace")
    stripped = text.lstrip(" \t\r\n")
    if not stripped:
        return "malformed", None
    try:
        obj, end = json.JSONDecoder().raw_decode(stripped)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed" if stripped[end:].strip(" \t\r\n") else "not_object", None
    if any(k not in FIELDS for k in obj):
        return "unknown_field", None
    if obj.get("birthDate") is None:
        return "no_birth_date", None
    ms = _birth_ms(obj["birthDate"])
    if ms is None:
        return "bad_birth_date", None
    return None, {
        "firstName": _text(obj.get("firstName")),
        "lastName": _text(obj.get("lastName")),
        "birth_ms": ms,
        "city": _text(obj.get("city")),
        "ipAddress": _text(obj.get("ipAddress")),
    }
