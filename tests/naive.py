"""A deliberately naive, single-process statement of the product rules, used
to check the Spark jobs: Python's json module, Decimal arithmetic and plain
loops over every row."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from decimal import ROUND_HALF_UP, Decimal

WHITESPACE = set("\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | {
    chr(c) for c in range(0x2000, 0x200B)}
IGNORED = {"web-scraper-order", "web-scraper-start-url", "quantity-available", "price"}
IDENTITY = [("manufacturer", "manufacturer"), ("series", "series"), ("part_number", "part-number"),
            ("product_type", "Connector Type"), ("pitch", "Pitch"), ("rows", "Rows"), ("positions", "Positions")]
FACT_FIELDS = [("manufacturer", "manufacturer"), ("series", "series"), ("product_type", "Connector Type"),
               ("pitch", "Pitch"), ("rows", "Rows"), ("positions", "Positions")]
FIXED = [name for name, _ in FACT_FIELDS]


def utrim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and s[i] in WHITESPACE:
        i += 1
    while j > i and s[j - 1] in WHITESPACE:
        j -= 1
    return s[i:j]


class Num(str):
    """A JSON number kept as its literal text."""


class Obj(list):
    """A JSON object kept as its ordered (key, value) pairs."""


def _reject(text):
    raise ValueError(text)


def _load(text: str):
    return json.loads(text, object_pairs_hook=Obj, parse_int=Num, parse_float=Num, parse_constant=_reject)


def compact(v) -> str:
    if isinstance(v, Num):
        return str(v)
    if isinstance(v, Obj):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(x) for k, x in v) + "}"
    if isinstance(v, list):
        return "[" + ",".join(compact(x) for x in v) + "]"
    return json.dumps(v, ensure_ascii=False)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str) and not isinstance(v, Num):
        return v
    return compact(v)


def parse(line: str):
    """(status, fields) with fields an ordered list of (key, text)."""
    t = utrim(line)
    if t == "":
        return "blank", None
    try:
        v = _load(t)
    except ValueError:
        return "malformed", None
    if not isinstance(v, Obj):
        return "not_object", None
    last = {}
    for k, x in v:
        last[k] = x
    out = []
    for i, (k, x) in enumerate(v):
        later = any(k2 == k for k2, _ in v[i + 1:])
        if not later and x is not None:
            out.append((k, as_text(x)))
    return "kept", out


def product_key(fields) -> str:
    d = dict(fields)
    ident = {name: (d.get(raw) or "") if d.get(raw) is not None else "" for name, raw in IDENTITY}
    text = json.dumps(ident, separators=(",", ":"), ensure_ascii=False)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def clean_quantity(text):
    if text is None:
        return None
    s = re.sub(r"[^0-9.]", "", text)
    m = re.match(r"[0-9]+", s)
    if not m:
        return None
    v = int(m.group(0))
    return v if v <= 2 ** 63 - 1 else None


def clean_price(text):
    if text is None:
        return None
    s = re.sub(r"[^0-9.]", "", text)
    m = re.match(r"[0-9]*(\.[0-9]*)?", s)
    tok = m.group(0) if m else ""
    if tok in ("", "."):
        return None
    v = Decimal(tok if not tok.startswith(".") else "0" + tok).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    if v >= Decimal(10) ** 12:
        return None
    return v


def attribute_key(name: str):
    k = name.lower().replace('"', "")
    k = re.sub(r"[^a-z0-9]+", "_", k).strip("_")
    return k or None


def attributes(fields):
    out = {}
    for k, v in fields:
        if k in IGNORED:
            continue
        val = utrim(v)
        if val in ("", "-"):
            continue
        key = attribute_key(k)
        if key is None:
            continue
        out.pop(key, None)
        out[key] = val
    return out


def utc_date(ts: dt.datetime) -> dt.date:
    return ts.astimezone(dt.timezone.utc).date() if ts.tzinfo else ts.date()


def snapshots(payloads):
    """{(uid, date): (time, job)} of the winning loads."""
    best = {}
    for p in payloads:
        key = (p["sitemap_uid"], utc_date(p["scraped_at"]))
        cand = (p["scraped_at"], p["scrape_job_id"])
        if key not in best or cand > best[key]:
            best[key] = cand
    return best


def facts(payloads, lines):
    """{(uid, date, product_key): fact dict} from the winning loads."""
    snaps = snapshots(payloads)
    winner_job = {job: (uid, d, t) for (uid, d), (t, job) in snaps.items()}
    distinct = {}
    for r in lines:
        distinct[(r["scrape_job_id"], r["line_no"])] = r
    first = {}
    for (job, line_no), r in sorted(distinct.items()):
        if job not in winner_job:
            continue
        status, fields = parse(r["line"])
        if status != "kept":
            continue
        pk = product_key(fields)
        if (job, pk) not in first:
            first[(job, pk)] = fields
    out = {}
    for (job, pk), fields in first.items():
        uid, d, t = winner_job[job]
        f = dict(fields)
        row = {"sitemap_uid": uid, "snapshot_date": d, "snapshot_time": t, "product_key": pk}
        for name, raw in FACT_FIELDS:
            row[name] = f.get(raw)
        row["quantity"] = clean_quantity(f.get("quantity-available"))
        row["price"] = clean_price(f.get("price"))
        row["attributes"] = attributes(fields)
        out[(uid, d, pk)] = row
    return out


def dimension(fact, name):
    return fact[name] if name in FIXED else fact["attributes"].get(name)


def pivot(fact_rows, rows, period="snapshot_date", sitemap_uid=None, start=None, end=None):
    """Long pivot rows as dicts, per the product's measure rules."""
    groups = {}
    for f in fact_rows:
        if sitemap_uid is not None and f["sitemap_uid"] != sitemap_uid:
            continue
        g = tuple(f["sitemap_uid"] if r == "sitemap_uid" else dimension(f, r) for r in rows)
        if sitemap_uid is None and "sitemap_uid" not in rows:
            g = (f["sitemap_uid"],) + g
        cell = groups.setdefault(g, {}).setdefault((f["snapshot_time"], f["snapshot_date"]), [[], []])
        cell[0].append(f["quantity"])
        cell[1].append(f["price"])
    out = []
    for g, cells in groups.items():
        prev = None
        first = True
        for (t, d) in sorted(cells):
            qs_, ps_ = cells[(t, d)]
            qv = [q for q in qs_ if q is not None]
            pv = [p for p in ps_ if p is not None]
            q = sum(qv) if qv else None
            avg = float(sum(pv)) / len(pv) if pv else None
            sold = 0 if first or prev is None or q is None else max(prev - q, 0)
            sales = None if avg is None else sold * avg
            row = dict(zip(rows, g[-len(rows):]))
            row.update({period: d if period == "snapshot_date" else t, "quantity": q, "avg_price": avg,
                        "quantity_sold": sold, "estimated_sales": sales})
            if sitemap_uid is None and "sitemap_uid" not in rows:
                row["sitemap_uid"] = g[0]
            prev, first = q, False
            if (start is None or d >= start) and (end is None or d <= end):
                out.append(row)
    return out
