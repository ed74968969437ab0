"""A plain-Python statement of the decode rules, used to check the Spark decode.

Rules: the first complete JSON value of the text (outer white space allowed) must
be an object, else every field is None; each field takes the key of the same
exact name, the last repeat winning; integers must be integral JSON numbers in
range, doubles any JSON number, booleans JSON true/false, strings keep strings
as they are and any other value as its JSON text; anything else is None.
"""

import json

RANGES = {"int": (-2**31, 2**31 - 1), "bigint": (-2**63, 2**63 - 1)}


def _reject_constant(name):
    raise ValueError(name)


class _Keep(dict):
    pass


def _first_object(text):
    dec = json.JSONDecoder(parse_constant=_reject_constant,
                           object_pairs_hook=lambda pairs: _Keep(pairs))
    try:
        value, _ = dec.raw_decode(text.lstrip(" \t\n\r"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _typed(value, kind):
    if value is None:
        return None
    if kind in RANGES:
        if isinstance(value, bool) or not isinstance(value, int):
            return None
        lo, hi = RANGES[kind]
        return value if lo <= value <= hi else None
    if kind in ("double", "float"):
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            return None
        return float(value)
    if kind == "boolean":
        return value if isinstance(value, bool) else None
    if kind == "string":
        return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"),
                                                              ensure_ascii=False)
    raise ValueError(kind)


def decode(payload: bytes | None, fields):
    if payload is None:
        return tuple(None for _ in fields)
    obj = _first_object(payload.decode("utf-8", errors="replace"))
    if obj is None:
        return tuple(None for _ in fields)
    return tuple(_typed(obj.get(name), kind) for name, kind in fields)


JSON_SPACE = " \t\n\r"


def single_object(text: str):
    """The object if the text, outer JSON white space aside, is exactly one object."""
    dec = json.JSONDecoder(parse_constant=_reject_constant,
                           object_pairs_hook=lambda pairs: _Keep(pairs))
    body = text.strip(JSON_SPACE)
    try:
        value, end = dec.raw_decode(body)
    except ValueError:
        return None
    if end != len(body) or not isinstance(value, dict):
        return None
    return value


def all_keys(text: str):
    """Distinct top-level keys of an exactly-one-object payload, else None."""
    dec = json.JSONDecoder(parse_constant=_reject_constant, object_pairs_hook=lambda p: p)
    body = text.strip(JSON_SPACE)
    try:
        value, end = dec.raw_decode(body)
    except ValueError:
        return None
    if end != len(body) or not isinstance(value, list):
        return None
    return {k for k, _ in value}


def bad_reason(payload: bytes | None, fields):
    if payload is None or len(payload) == 0:
        return "empty"
    obj = single_object(payload.decode("utf-8", errors="replace"))
    if obj is None:
        return "not_object"
    for name, kind in fields:
        if kind != "string" and obj.get(name) is not None and _typed(obj.get(name), kind) is None:
            return "wrong_type"
    if obj.get("ts") is None:
        return "no_ts"
    return None
