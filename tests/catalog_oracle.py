"""A plain-Python statement of the catalog rules, used only as a test oracle.

It flattens each document with Python's json module (numbers kept as
written), classifies rejects, and builds the aligned report line by line.
"""

from __future__ import annotations

import json
import re


class Num(str):
    """A JSON number, kept as its source text."""


class Obj(list):
    """A JSON object as its (key, value) pairs in document order."""


def _no_constant(name):
    raise ValueError(name)


def _strict_pairs(items):
    keys = [k for k, _ in items]
    if len(keys) != len(set(keys)):
        raise KeyError("duplicate")
    return Obj(items)


def parse(text):
    """(reason, value): reason is None for a valid object without repeated member names."""
    try:
        value = json.loads(text, object_pairs_hook=_strict_pairs, parse_float=Num, parse_int=Num, parse_constant=_no_constant)
    except KeyError:
        try:
            value = json.loads(text, object_pairs_hook=Obj, parse_constant=_no_constant)
        except ValueError:
            return "invalid", None
        return ("duplicate_key" if isinstance(value, Obj) else "not_object"), None
    except ValueError:
        return "invalid", None
    if not isinstance(value, Obj):
        return "not_object", None
    return None, value


def kind(v) -> str:
    if isinstance(v, Num):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "object" if isinstance(v, Obj) else "array"


def compact(v) -> str:
    if isinstance(v, Obj):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(x) for k, x in v) + "}"
    if isinstance(v, list):
        return "[" + ",".join(compact(x) for x in v) + "]"
    if isinstance(v, Num):
        return str(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    return {True: "true", False: "false", None: "null"}[v]


def text_of(v) -> str:
    k = kind(v)
    if k == "null":
        return ""
    if k == "boolean":
        return "true" if v else "false"
    if k in ("string", "number"):
        return str(v)
    return compact(v)


def leaves(obj: Obj):
    """[(path, kind, text, in_array)] by the walking rules."""
    out = []

    def walk(v, path, in_array):
        k = kind(v)
        if k == "object":
            for key, x in v:
                walk(x, key if path is None else f"{path}.{key}", False)
        elif k == "array" and not in_array:
            for i, x in enumerate(v):
                walk(x, f"{path}.{i}", True)
        else:
            out.append((path, k, text_of(v), in_array))

    walk(obj, None, False)
    return out


def classify(text):
    """(reason, leaves)."""
    reason, obj = parse(text)
    if reason:
        return reason, None
    lv = leaves(obj)
    paths = [p for p, *_ in lv]
    if len(paths) != len(set(paths)):
        return "collision", None
    return None, lv


_PAREN = re.compile(r"\(([^)\n]*)\)")


def cell(k, text, in_array):
    if k == "string" and not in_array:
        m = _PAREN.search(text)
        shown = m.group(1) if m else text
    elif k == "boolean":
        shown = "True" if text == "true" else "False"
    elif k == "null":
        shown = "None"
    else:
        shown = text
    return re.sub(r"[\t\n\r]", " ", shown)


def truthy(k, text, in_array):
    if k == "null":
        return False
    if k == "boolean":
        return text == "true"
    if k == "number":
        return float(text) != 0
    if k == "array":
        return text != "[]"
    if not in_array:
        m = _PAREN.search(text)
        return (m.group(1) if m else text) != ""
    return text != ""


def sort_name(lv):
    for p, k, t, a in lv:
        if p == "name" and k != "null":
            return cell(k, t, a)
    return ""


def report(docs):
    """docs: [(doc_id, text)] -> (kept [(path, width)], lines [(row_no, line)], order, profile)."""
    valid = []
    for doc_id, text in docs:
        reason, lv = classify(text)
        if reason is None:
            valid.append((doc_id, lv))
    prof = {}
    for _, lv in valid:
        for p, k, t, a in lv:
            tr, w = prof.get(p, (False, len(p)))
            prof[p] = (tr or truthy(k, t, a), max(w, len(cell(k, t, a))))
    kept = sorted((p for p, (tr, _) in prof.items() if tr), key=lambda p: (p != "name", p.encode("utf-8")))
    widths = {p: prof[p][1] + 5 for p in kept}
    ordered = sorted(valid, key=lambda r: (sort_name(r[1]).encode("utf-8"), r[0]))
    lines = [(0, "\t".join(p.ljust(widths[p]) for p in kept))]
    order = []
    for i, (doc_id, lv) in enumerate(ordered, start=1):
        cells = {p: cell(k, t, a) for p, k, t, a in lv}
        lines.append((i, "\t".join(cells.get(p, "").ljust(widths[p]) for p in kept)))
        order.append((doc_id, i, sort_name(lv)))
    return [(p, widths[p]) for p in kept], lines, order, prof
