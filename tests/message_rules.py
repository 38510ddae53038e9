"""Plain-Python statement of the message decoding rules, used to check the Spark jobs.

Parses each payload with the standard ``json`` module, keeping every number's
text as written, and applies the decoding and coercion rules one message at
a time. Only for tests over small tables.
"""

from __future__ import annotations

import json
import math
import re

FIELDS = (("Month", "int", 0), ("DayOfWeek", "int", 0), ("CRSDepTime", "int", 0),
          ("Distance", "double", 0.0), ("DepDelay", "int", 0),
          ("Operating_Airline", "string", ""), ("Origin", "string", ""), ("Dest", "string", ""))

_INT = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*$")
_DOUBLE = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0b\f\r]*$")


class Num:
    """A JSON number with the text it was written as."""

    def __init__(self, text: str):
        self.text = text


def parse(payload):
    """The payload as a dict with numbers kept as :class:`Num`, or None when not one object."""
    if payload is None:
        return None
    try:
        obj = json.loads(payload, parse_int=Num, parse_float=Num, parse_constant=Num)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def text_of(value):
    """A decoded field's text, as the decoder exposes it."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, Num):
        return value.text
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def coerce(payload):
    """(fields dict, error) under the consumer's rules."""
    obj = parse(payload)
    if obj is None:
        return {name: None for name, _, _ in FIELDS}, "unparseable"
    out, bad = {}, False
    for name, kind, default in FIELDS:
        value = obj.get(name)
        if kind == "string":
            if value is None:
                out[name] = default
            elif isinstance(value, (bool, list, dict)):
                bad = True
            elif isinstance(value, Num) and float(value.text) == 0:
                out[name] = default
            else:
                out[name] = text_of(value)
            continue
        if value is None or value == "":
            out[name] = default
            continue
        if isinstance(value, (bool, list, dict)):
            bad = True
            continue
        text = value.text if isinstance(value, Num) else value
        if kind == "int":
            m = _INT.match(text)
            number = int(m.group(1)) if m else None
            if number is None or not -2**31 <= number < 2**31:
                bad = True
            else:
                out[name] = number
        else:
            m = _DOUBLE.match(text)
            number = float(m.group(1)) if m else None
            if number is None or math.isinf(number) or math.isnan(number):
                bad = True
            else:
                out[name] = number
    if bad:
        return {name: None for name, _, _ in FIELDS}, "bad_value"
    return out, None
