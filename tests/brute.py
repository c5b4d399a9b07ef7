"""Plain-Python statements of the decoding rules, row by row.

Tests compare the Spark jobs with these straightforward versions on small
inputs; they are deliberately simple and slow.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import unicodedata

_WS = " \t\r\n"


def _parse_with_kinds(text: str):
    """json.loads, but numbers become (kind, value) pairs."""
    return json.loads(text, parse_int=lambda s: ("int", int(s)),
                      parse_float=lambda s: ("float", float(s)),
                      parse_constant=lambda s: ("float", float(s)))


def decode_line(line: str):
    """(reason, account, time, steps, glucose); reason None for valid lines."""
    stripped = line.strip(_WS)
    bad = ("bad_field", None, None, None, None)
    if stripped == "":
        return ("blank", None, None, None, None)
    try:
        obj = _parse_with_kinds(stripped)
    except ValueError:
        return ("not_json", None, None, None, None)
    if not isinstance(obj, dict):
        return ("not_object", None, None, None, None)
    acc, tim = obj.get("account"), obj.get("time")
    stp, glu = obj.get("steps_count"), obj.get("glucose_level")
    if isinstance(acc, str):
        account = acc
    elif isinstance(acc, tuple):
        account = _number_text(stripped, "account")
    else:
        return bad
    if not (isinstance(tim, tuple) and math.isfinite(tim[1])):
        return bad
    if not (isinstance(stp, tuple) and stp[0] == "int" and -2**63 <= stp[1] < 2**63):
        return bad
    if not isinstance(glu, tuple):
        return bad
    t = float(tim[1])
    if not (-62135596800.0 <= t < 253402300800.0):
        return bad
    return (None, account, t, stp[1], float(glu[1]))


def _number_text(text: str, key: str) -> str:
    """JSON text of the last top-level numeric member ``key``."""
    decoder = json.JSONDecoder()
    idx = 0
    text = text.strip(_WS)
    assert text[0] == "{"
    idx = 1
    found = None
    ws = re.compile(r"[ \t\n\r]*")
    while True:
        idx = ws.match(text, idx).end()
        if text[idx] == "}":
            break
        k, idx = decoder.raw_decode(text, idx)
        idx = ws.match(text, idx).end()
        assert text[idx] == ":"
        idx = ws.match(text, idx + 1).end()
        start = idx
        _, idx = decoder.raw_decode(text, idx)
        if k == key:
            found = text[start:idx]
        idx = ws.match(text, idx).end()
        if text[idx] == ",":
            idx += 1
    return found


_EVENT_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                         r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?")


def _event_instant(text: str):
    if not _EVENT_TIME.fullmatch(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    try:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    except (OverflowError, ValueError):
        return None


def _bad_path(part: str) -> bool:
    return part.startswith("/") or ".." in part.split("/")


def decode_payload(payload: bytes):
    """(reason, fields dict); reason None for valid messages."""
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return ("not_utf8", None)
    try:
        obj = json.loads(text.strip(_WS)) if text.strip(_WS) else json.loads(text)
    except ValueError:
        return ("not_json", None)
    if not isinstance(obj, dict):
        return ("not_object", None)
    names = ("event_time", "bucket_name", "folder_name", "file_name")
    if not all(isinstance(obj.get(k), str) for k in names):
        return ("bad_field", None)
    ts = _event_instant(obj["event_time"])
    if ts is None:
        return ("bad_time", None)
    if _bad_path(obj["folder_name"]) or _bad_path(obj["file_name"]):
        return ("bad_path", None)
    acc = obj.get("account_id")
    if acc is not None and not isinstance(acc, str):
        acc = _number_text(text, "account_id") if isinstance(acc, (int, float)) else json.dumps(acc)
    fields = {k: obj[k] for k in names}
    fields["account_id"] = acc
    fields["event_ts"] = ts
    return (None, fields)


_FILE = re.compile(r"records_(\d+)_(\d+)_(\d+)\.gz")


def parse_file_name(name: str):
    """(shard, offset, epoch) or None; digits are any Unicode decimal digit."""
    m = _FILE.match(name)
    if not m:
        return None
    epoch = int("".join(str(unicodedata.digit(c)) for c in m.group(3)))
    if epoch >= 2**63:
        epoch = None
    return (m.group(1), m.group(2), epoch)
