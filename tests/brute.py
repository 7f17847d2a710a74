"""Day-by-day loads written plainly in Python, for small inputs.

They follow the load rules literally, one load day after another, so they
check the set-based Spark replays independently.
"""

from __future__ import annotations

import datetime as dt
import re

_ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def strict_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not _ISO.match(t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def _rank(v):
    return (0, 0) if v is None else (1, v)


def latest(rows, key_fn, fields):
    """Last landed row per key; ties go to the greatest remaining values (NULL least)."""
    best = {}
    for r in rows:
        k = key_fn(r)
        if any(x is None for x in (k if isinstance(k, tuple) else (k,))):
            continue
        score = (r["data_date"],) + tuple(_rank(r[f]) for f in fields)
        if k not in best or score > best[k][0]:
            best[k] = (score, r)
    return {k: v[1] for k, v in best.items()}


LINE_FIELDS = ["product_number", "quantity", "unit_cost", "unit_price", "unit_sale_price", "ship_date", "source_id"]
HEADER_FIELDS = ["retailer_name", "retailer_site_code", "order_date", "order_close_date", "branch_code",
                 "order_method_code", "source_id"]
WAREHOUSE_FIELDS = ["address1", "city", "postal_zone", "country_code", "warehouse_branch_code", "source_id"]


def accepted_lines(rows):
    def ok(r):
        return (r["order_detail_code"] is not None and r["order_number"] is not None
                and all(r[c] is not None and r[c] > 0 for c in ("quantity", "unit_cost", "unit_price",
                                                                 "unit_sale_price")))
    return [r for r in rows if ok(r)]


def accepted_headers(rows):
    return [r for r in rows if r["order_number"] is not None and r["retailer_name"] is not None
            and r["order_date"] is not None]


TRACKED = ["BRANCH_CODE", "WAREHOUSE_BRANCH_CODE", "COUNTRY_CODE", "WAREHOUSE_CITY", "QUANTITY", "UNIT_COST",
           "UNIT_PRICE", "UNIT_SALE_PRICE", "ORDER_CLOSE_DATE"]
TEXT = {"BRANCH_CODE", "WAREHOUSE_BRANCH_CODE", "COUNTRY_CODE", "WAREHOUSE_CITY"}


def _s(v):
    return None if v is None else str(v)


class _Latest:
    """The last landed row per key, kept up to date as rows arrive in landing order."""

    def __init__(self, key_fn, fields):
        self.key_fn, self.fields, self.best = key_fn, fields, {}

    def add(self, r):
        k = self.key_fn(r)
        if any(x is None for x in (k if isinstance(k, tuple) else (k,))):
            return None
        score = (r["data_date"],) + tuple(_rank(r[f]) for f in self.fields)
        if k not in self.best or score > self.best[k][0]:
            self.best[k] = (score, r)
        return k

    def get(self, k):
        v = self.best.get(k)
        return None if v is None else v[1]


def order_dimension(lines, headers, warehouses, whole_source=False):
    """The order dimension after loading every landing day of accepted lines in order.

    With ``whole_source`` each day on which anything lands is loaded, and compares every line known by then.
    """
    landed = {r["data_date"].date() for rows in (lines, headers, warehouses) for r in rows}
    lines = sorted(accepted_lines(lines), key=lambda r: r["data_date"])
    headers = sorted(accepted_headers(headers), key=lambda r: r["data_date"])
    warehouses = sorted(warehouses, key=lambda r: r["data_date"])
    days = sorted(landed if whole_source else {r["data_date"].date() for r in lines})
    cur_lines = _Latest(lambda r: (r["order_detail_code"], r["order_number"]), LINE_FIELDS)
    cur_heads = _Latest(lambda r: r["order_number"], HEADER_FIELDS)
    cur_wh = _Latest(lambda r: r["branch_code"], WAREHOUSE_FIELDS)
    pos = {"l": 0, "h": 0, "w": 0}
    dim = []          # list of dicts
    active = {}       # key -> index in dim
    next_key = 1
    audit = []
    for d in days:
        cut = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        touched = set()
        for name, rows, latest_rows in (("l", lines, cur_lines), ("h", headers, cur_heads),
                                        ("w", warehouses, cur_wh)):
            while pos[name] < len(rows) and rows[pos[name]]["data_date"] < cut:
                k = latest_rows.add(rows[pos[name]])
                if name == "l" and k is not None:
                    touched.add(k)
                pos[name] += 1
        source = []
        for k in cur_lines.best if whole_source else touched:
            ln = cur_lines.get(k)
            if ln["data_date"].date() != d and not whole_source:
                continue
            h = cur_heads.get(ln["order_number"])
            if h is None:
                continue
            w = cur_wh.get(h["branch_code"]) if h["branch_code"] is not None else None
            source.append({
                "ORDER_DETAIL_CODE": k[0], "ORDER_NUMBER": k[1], "BRANCH_CODE": _s(h["branch_code"]),
                "WAREHOUSE_BRANCH_CODE": _s(w["warehouse_branch_code"]) if w else None,
                "COUNTRY_CODE": _s(w["country_code"]) if w else None, "WAREHOUSE_CITY": w["city"] if w else None,
                "SHIP_DATE": ln["ship_date"], "QUANTITY": ln["quantity"], "UNIT_COST": ln["unit_cost"],
                "UNIT_PRICE": ln["unit_price"], "UNIT_SALE_PRICE": ln["unit_sale_price"],
                "ORDER_DATE": strict_date(h["order_date"]), "ORDER_CLOSE_DATE": h["order_close_date"]})
        inserted = updated = 0
        new_versions = []
        for src in source:
            k = (src["ORDER_DETAIL_CODE"], src["ORDER_NUMBER"])
            if k in active:
                row = dim[active[k]]
                changed = False
                for c in TRACKED:
                    a, b = row[c], src[c]
                    if c in TEXT:
                        a, b = a or "", b or ""
                    if a != b:
                        changed = True
                updated += 1
                if changed:
                    row["END_EFFECTIVE_DATE"] = d
                    row["UPDATE_DATE"] = d
                    row["CHANGE_INFO"] = "U"
                    new_versions.append((k, src, row["VERSION_NUM"] + 1, row["DATA_DATE"]))
                else:
                    row["SHIP_DATE"] = src["SHIP_DATE"]
                    row["ORDER_DATE"] = src["ORDER_DATE"]
                    row["UPDATE_DATE"] = d
            else:
                new_versions.append((k, src, 1, d))
        for k, src, ver, data_date in sorted(new_versions, key=lambda x: x[0]):
            row = dict(src)
            row.update({"ORDER_KEY": next_key, "SOURCE_ID": "ORDER", "DATA_DATE": data_date, "UPDATE_DATE": d,
                        "BEGIN_EFFECTIVE_DATE": d, "END_EFFECTIVE_DATE": None, "VERSION_NUM": ver,
                        "CHANGE_INFO": "I"})
            next_key += 1
            dim.append(row)
            active[k] = len(dim) - 1
            inserted += 1
        audit.append((d, inserted, updated))
    return dim, audit


def scd1_dimension(events_by_day, key, update_cols, insert_only_cols, sk, insert_source, update_source=None):
    """Replay type 1 loads: ``events_by_day`` is [(day, [rows as dicts])] in day order."""
    dim = {}
    next_key = 1
    audit = []
    for d, rows in events_by_day:
        ins = upd = 0
        new_keys = []
        for r in rows:
            k = r[key]
            if k in dim:
                row = dim[k]
                for c in update_cols:
                    row[c] = r[c]
                row["UPDATE_DATE"] = d
                if update_source is not None:
                    row["SOURCE_ID"] = update_source
                upd += 1
            else:
                new_keys.append(r)
        for r in sorted(new_keys, key=lambda x: x[key]):
            row = {c: r[c] for c in (key, *update_cols, *insert_only_cols)}
            row.update({sk: next_key, "SOURCE_ID": insert_source, "DATA_DATE": d, "UPDATE_DATE": d})
            next_key += 1
            dim[r[key]] = row
            ins += 1
        audit.append((d, ins, upd))
    return dim, audit
