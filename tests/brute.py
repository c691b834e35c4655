"""Plain-Python statements of the jobs' rules, applied row by row to small
inputs. They are slow on purpose: the point is to read like the rules."""

import ast
import json
import math
import re
from decimal import Decimal, InvalidOperation

REASONS = ["unparsable", "no_asin", "no_title", "no_price", "bad_price", "no_imurl", "no_category"]


def parse_literal(line):
    try:
        v = ast.literal_eval(line)
    except Exception:
        return None
    return v if isinstance(v, dict) else None


def price_value(p):
    if isinstance(p, bool):
        return None
    if isinstance(p, (int, float)):
        if isinstance(p, float) and not math.isfinite(p):
            return None
        return Decimal(repr(p)) if isinstance(p, float) else Decimal(p)
    if isinstance(p, str):
        try:
            d = Decimal(p.strip())
        except InvalidOperation:
            return None
        return d if d.is_finite() else None
    return None


def classify_line(line):
    """(reason or None, values dict)."""
    rec = parse_literal(line)
    if rec is None:
        return "unparsable", None
    if not isinstance(rec.get("asin"), str):
        return "no_asin", None
    if rec.get("title") is None:
        return "no_title", None
    if rec.get("price") is None:
        return "no_price", None
    price = price_value(rec["price"])
    if price is None:
        return "bad_price", None
    if rec.get("imUrl") is None:
        return "no_imurl", None
    cats = rec.get("categories")
    try:
        cat = cats[1][1]
    except Exception:
        cat = None
    if not isinstance(cat, str):
        return "no_category", None
    clean = cat.replace("&", "").replace("  ", " ")
    return None, {"asin": rec["asin"], "category": clean, "price": price, "title": str(rec["title"]),
                  "imUrl": str(rec["imUrl"])}


def catalog_etl(dump_rows):
    best = {}
    for line_no, line in dump_rows:
        reason, vals = classify_line(line)
        if reason is None and (vals["asin"] not in best or best[vals["asin"]][0] < line_no):
            best[vals["asin"]] = (line_no, vals)
    return {a: dict(v, line_no=n) for a, (n, v) in best.items()}


def rejects(dump_rows):
    out = {}
    for line_no, line in dump_rows:
        reason, _ = classify_line(line)
        if reason:
            out[line_no] = reason
    return out


# ------------------------------------------------------------------ put requests

TABLE_KEYS = {"shop-electronics": ["asin"], "song-catalog": ["Artist", "SongTitle"], "featured-goods": ["id"]}
SHOP_TYPES = {"asin": "S", "category": "S", "price": "N", "title": "S", "imUrl": "S"}
NUMBER = re.compile(r"^-?([0-9]+)(\.[0-9]+)?$")


def _typed_ok(v, depth=0):
    if not isinstance(v, dict) or len(v) != 1:
        return False
    (tag, inner), = v.items()
    if tag in ("S", "N"):
        return isinstance(inner, str)
    if tag == "M" and depth < 2:
        return isinstance(inner, dict) and all(_typed_ok(x, depth + 1) for x in inner.values())
    return False


def _numbers(v):
    (tag, inner), = v.items()
    if tag == "N":
        yield inner
    elif tag == "M":
        for x in inner.values():
            yield from _numbers(x)


def put_reason(table, item_text):
    if table not in TABLE_KEYS:
        return "unknown_table"
    try:
        item = json.loads(item_text)
    except Exception:
        return "bad_json"
    if not isinstance(item, dict):
        return "bad_json"
    if not all(_typed_ok(v) for v in item.values()):
        return "bad_type"
    if table == "shop-electronics":
        for a, tag in SHOP_TYPES.items():
            if a in item and tag not in item[a]:
                return "bad_type"
    for k in TABLE_KEYS[table]:
        v = item.get(k)
        text = None if v is None else (v.get("S") if "S" in v else v.get("N"))
        if v is None or text is None or text == "":
            return "no_key"
    for v in item.values():
        for n in _numbers(v):
            m = NUMBER.match(n)
            if not m or len(m.group(1).lstrip("0")) > 28:
                return "bad_number"
    return None


def latest_valid(puts, table):
    best = {}
    for rid, tname, item_text in puts:
        if tname != table or put_reason(tname, item_text):
            continue
        item = json.loads(item_text)
        key = tuple(item[k].get("S", item[k].get("N")) for k in TABLE_KEYS[table])
        if key not in best or best[key][0] < rid:
            best[key] = (rid, item)
    return best


def plain_decimal(d):
    if d is None:
        return None
    s = format(d, "f")
    if "." in s:
        s = s.rstrip("0").rstrip(".")
    return s


def escape(s):
    return "" if s is None else s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")


def request_value(function_name, event_text):
    try:
        ev = json.loads(event_text)
    except Exception:
        return None
    if not isinstance(ev, dict):
        return None
    v = ev.get("category" if function_name == "query_by_category" else "asin")
    return v if isinstance(v, str) else None
