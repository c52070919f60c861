"""A sequential restatement of the producer's rules, for comparison with the Spark jobs.

It sorts the lines, lists each dimension's allocation events in that order and
numbers them.  It is deliberately simple and slow, and only used on small test
tables.
"""

from __future__ import annotations

import datetime as dt
import math
import re

NUMBER_FIELDS = [
    ("product_price", "double"), ("product_quantity", "int"), ("product_weight", "double"),
    ("product_rating", "double"), ("product_reviews", "int"), ("sale_quantity", "int"),
    ("sale_total_price", "double"),
]
_D = r"[0-9](?:_?[0-9])*"
INT_RE = re.compile(rf"[+-]?{_D}")
DOUBLE_RE = re.compile(rf"[+-]?(?:{_D}(?:\.(?:{_D})?)?|\.{_D})(?:[eE][+-]?{_D})?")
SPECIAL_RE = re.compile(r"[+-]?(?:inf|infinity|nan)", re.IGNORECASE)
DATE_RE = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")


def norm(x):
    return (x or "").strip().lower()


def parse_date(x):
    s = (x or "").strip()
    m = DATE_RE.fullmatch(s)
    if not m:
        return None
    mo, d, y = (int(g) for g in m.groups())
    if y < 1:
        return None
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def is_bad(value, kind):
    if value is None or value == "":
        return False
    s = value.strip()
    if kind == "int":
        return INT_RE.fullmatch(s) is None
    return DOUBLE_RE.fullmatch(s) is None and SPECIAL_RE.fullmatch(s) is None


def to_double(value):
    if value is None or value == "":
        return 0.0
    if is_bad(value, "double"):
        return None
    return float(value.strip())


def to_int(value):
    if value is None or value == "":
        return 0
    if is_bad(value, "int"):
        return None
    v = int(value.strip())
    return v if -2**31 <= v < 2**31 else None


def matching(name):
    return name.startswith("MOCK_DATA") and name.endswith(".csv")


def numbered(keys, blank_is_event):
    """The id of each key in line order; None stands for a line that takes no part.

    Allocation events are the lines where a key is new, and blank lines if
    ``blank_is_event``.  A key's id is the place of its event among all events;
    a blank line's own event gives it no id but 0.
    """
    first = {}
    for line, key in enumerate(keys):
        first.setdefault(key, line)
    events = [line for line, key in enumerate(keys)
              if key is not None and (first[key] == line or (blank_is_event and key == ""))]
    place = {line: i for i, line in enumerate(events, 1)}
    return [None if key is None else 0 if blank_is_event and key == "" else place[first[key]] for key in keys]


def run(rows):
    """rows: dicts with src_file, row_no and the business fields (NULLs as None).

    Returns one dict per matching line with seq, status, bad_field, the five
    ids and date_id, in line order.
    """
    lines = sorted((r for r in rows if matching(r["src_file"])),
                   key=lambda r: (r["src_file"].encode("utf-8"), r["row_no"]))
    faults = [next((f for f, kind in NUMBER_FIELDS if is_bad(r.get(f), kind)), None) for r in lines]
    ends = {}
    for r, fault in zip(lines, faults):
        if fault:
            ends.setdefault(r["src_file"], r["row_no"])
    out = []
    for seq, (r, fault) in enumerate(zip(lines, faults), 1):
        end = ends.get(r["src_file"], math.inf)
        status = "kept" if r["row_no"] < end else "bad" if r["row_no"] == end else "skipped"
        out.append({"src_file": r["src_file"], "row_no": r["row_no"], "seq": seq, "status": status,
                    "bad_field": fault if status == "bad" else None})
    taking = [None if o["status"] == "skipped" else r for o, r in zip(out, lines)]
    columns = {
        "customer_id": ([r and norm(r.get("customer_email")) for r in taking], True),
        "seller_id": ([r and norm(r.get("seller_email")) for r in taking], True),
        "supplier_id": ([r and norm(r.get("supplier_email")) for r in taking], True),
        "product_id": ([r and "|".join(norm(r.get(f"product_{f}")) for f in ("name", "brand", "category"))
                        for r in taking], False),
        "store_id": ([r and "|".join(norm(r.get(f"store_{f}")) for f in ("name", "city")) for r in taking], False),
        "date_id": ([parse_date(r.get("sale_date")) if o["status"] == "kept" else None
                     for o, r in zip(out, lines)], False),
    }
    for name, (keys, blank_is_event) in columns.items():
        for o, number in zip(out, numbered(keys, blank_is_event)):
            o[name] = number
    return out


def finite(x):
    return x is not None and not math.isnan(x) and not math.isinf(x)
