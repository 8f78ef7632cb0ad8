"""A plain-Python statement of the intake rules, row by row, used as an independent check.

It restates what parsing, validation, key assignment and the round trip
return, written from the rules rather than from the Spark plans, and runs
on small tables in the test process only.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pandas as pd

CELLS = ["brand", "models", "ceo", "country", "headquarters", "engine_types", "founders",
         "foundation", "ev", "operating_income"]

DATE_TEXT = re.compile(r"( ?[0-9]|[0-9]{2})/([0-9]{1,2})/([0-9]{4})")
INT_TEXT = re.compile(r"[ \t\n\r\x0b\x0c\x1c-\x1f]*([+-]?[0-9]+)[ \t\n\r\x0b\x0c\x1c-\x1f]*")
INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def _val(v):
    if v is None:
        return None
    if isinstance(v, float) and pd.isna(v):
        return None
    if v is pd.NaT:
        return None
    return v


def load(folder: str, name: str) -> list[dict]:
    df = pd.read_parquet(f"{folder}/{name}.parquet")
    return [{k: _val(v) for k, v in r.items()} for r in df.to_dict("records")]


def is_blank(r: dict) -> bool:
    return all(r[c] is None for c in CELLS) and r["foundation_date"] is None


def parse_date_text(s: str):
    m = DATE_TEXT.fullmatch(s)
    if not m:
        return None
    d, mo, y = int(m.group(1)), int(m.group(2)), int(m.group(3))
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def parse_int(s, lo_hi):
    if s is None:
        return None
    m = INT_TEXT.fullmatch(s)
    if not m:
        return None
    v = int(m.group(1))
    return v if lo_hi[0] <= v <= lo_hi[1] else None


def parse_income_line(line: str):
    fields = line.split(": ")
    if len(fields) < 2:
        return (None, None)
    y, i = parse_int(fields[0], INT32), parse_int(fields[1], INT64)
    if y is None or i is None:
        return (None, None)
    return (y, i)


def native_date(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def parse(r: dict) -> dict:
    hq = r["headquarters"]
    if hq is None:
        city, hq_country = None, None
    elif ", " in hq:
        city, hq_country = hq.rsplit(", ", 1)
    else:
        city, hq_country = None, hq
    fd = native_date(r["foundation_date"])
    return {
        "src_file": r["src_file"], "src_row": r["src_row"], "brand": r["brand"],
        "models": None if r["models"] is None else r["models"].split(", "),
        "ceo": None if r["ceo"] is None else r["ceo"].strip(),
        "country": r["country"], "hq_city": city, "hq_country": hq_country,
        "engine_types": None if r["engine_types"] is None else r["engine_types"].split(", "),
        "founders": None if r["founders"] is None else [
            x.strip() for x in r["founders"].replace("\n", "").replace("\t", "").split(",")],
        "foundation": fd if fd is not None else (
            None if r["foundation"] is None else parse_date_text(r["foundation"])),
        "ev": r["ev"] == "Y",
        "operating_income": None if r["operating_income"] is None else [
            parse_income_line(x) for x in r["operating_income"].split("\n")],
    }


def label_ids(rows: list[dict], label: str) -> dict[str, list[int]]:
    out = defaultdict(list)
    for r in rows:
        if r[label] is not None:
            out[r[label]].append(r["id"])
    return out


def violations(r: dict, p: dict, countries: dict, engines: dict) -> set[tuple[str, str]]:
    v = set()
    for c in ["brand", "models", "ceo", "country", "headquarters", "engine_types", "founders", "operating_income"]:
        if r[c] is None:
            v.add((c, "not_null"))
    if r["foundation"] is None and r["foundation_date"] is None:
        v.add(("foundation", "not_null"))
    if r["foundation_date"] is None and r["foundation"] is not None and p["foundation"] is None:
        v.add(("foundation", "bad_date"))
    if r["country"] is not None:
        n = len(countries.get(r["country"], []))
        if n == 0:
            v.add(("country", "unknown_country"))
        elif n > 1:
            v.add(("country", "ambiguous_country"))
    if r["headquarters"] is not None:
        if p["hq_city"] is None:
            v.add(("headquarters", "no_city"))
        if p["hq_country"] not in countries:
            v.add(("headquarters", "unknown_hq_country"))
    if p["engine_types"] is not None:
        if any(x not in engines for x in p["engine_types"]):
            v.add(("engine_types", "unknown_engine"))
        if len(set(p["engine_types"])) < len(p["engine_types"]):
            v.add(("engine_types", "repeated_engine"))
    if p["operating_income"] is not None:
        if any(y is None for y, _ in p["operating_income"]):
            v.add(("operating_income", "bad_income"))
        years = [y for y, _ in p["operating_income"] if y is not None]
        if len(set(years)) < len(years):
            v.add(("operating_income", "repeated_year"))
    if p["brand"] is not None and len(p["brand"]) > 80:
        v.add(("brand", "too_long"))
    if p["ceo"] is not None and len(p["ceo"]) > 100:
        v.add(("ceo", "too_long"))
    if p["models"] is not None and any(len(x) > 80 for x in p["models"]):
        v.add(("models", "too_long"))
    if p["hq_city"] is not None and len(p["hq_city"]) > 100:
        v.add(("headquarters", "too_long"))
    if p["founders"] is not None and any(len(x) > 120 for x in p["founders"]):
        v.add(("founders", "too_long"))
    return v


def next_id(rows: list[dict]) -> int:
    ids = [r["id"] for r in rows if r["id"] is not None]
    return max(ids) + 1 if ids else 0


class Intake:
    """Parsed, validated and keyed intake rows of one folder of tables."""

    def __init__(self, folder: str | None = None, *, sheet=None, country=None, engine=None, store=None):
        self.sheet = sheet if folder is None else load(folder, "maker_sheet")
        self.country = country if folder is None else load(folder, "country_ref")
        self.engine = engine if folder is None else load(folder, "engine_ref")
        self.countries = label_ids(self.country, "nicename")
        self.engines = label_ids(self.engine, "type")
        self.rows = sorted((r for r in self.sheet if not is_blank(r)), key=lambda r: (r["src_file"], r["src_row"]))
        self.parsed = [parse(r) for r in self.rows]
        self.bad = [violations(r, p, self.countries, self.engines) for r, p in zip(self.rows, self.parsed)]
        names = ["company_store", "model_store", "founder_store", "headquarter_store"]
        self.store = {n: load(folder, n) for n in names} if folder is not None else (store or {n: [] for n in names})

    def next_keys(self, empty: bool = False) -> dict[str, int]:
        if empty:
            return {k: 0 for k in self.store}
        return {k: next_id(v) for k, v in self.store.items()}

    def keyed(self, only_clean: bool, empty_store: bool = False,
              files: set[str] | None = None) -> list[tuple[int, dict, dict]]:
        """``(company_id, raw, parsed)`` of the rows a load takes, in key order.

        ``files`` limits the batch to those workbooks.
        """
        bad_files = {r["src_file"] for r, b in zip(self.rows, self.bad) if b}
        keys = self.next_keys(empty_store)
        out = []
        k = keys["company_store"]
        for r, p in zip(self.rows, self.parsed):
            if only_clean and r["src_file"] in bad_files:
                continue
            if files is not None and r["src_file"] not in files:
                continue
            out.append((k, r, p))
            k += 1
        return out

    def children(self, only_clean: bool, empty_store: bool = False,
                 files: set[str] | None = None) -> dict[str, list[tuple]]:
        keys = self.next_keys(empty_store)
        nm, nf, nh = keys["model_store"], keys["founder_store"], keys["headquarter_store"]
        out = defaultdict(list)
        for cid, r, p in self.keyed(only_clean, empty_store, files):
            for pos, name in enumerate(p["models"] or []):
                out["Model"].append((nm, cid, pos, name))
                nm += 1
            for pos, name in enumerate(p["founders"] or []):
                out["Founder"].append((nf, cid, pos, name))
                nf += 1
            if r["headquarters"] is not None:
                ids = self.countries.get(p["hq_country"])
                out["Headquarter"].append((nh, cid, min(ids) if ids else None, p["hq_city"]))
                nh += 1
            for pos, e in enumerate(p["engine_types"] or []):
                ids = self.engines.get(e)
                out["EngineType"].append((cid, pos, min(ids) if ids else None))
            for line, (y, i) in enumerate(p["operating_income"] or []):
                out["OperatingIncome"].append((cid, line, y, i))
        return out

    def round_trip(self, files: set[str] | None = None) -> Counter:
        """Flat rows of the loaded rows after a load into an empty store."""
        engine_label = {}
        for e in self.engine:
            engine_label.setdefault(e["id"], e["type"])
        out = Counter()
        for _, r, p in self.keyed(only_clean=True, empty_store=True, files=files):
            ids = sorted(min(self.engines[e]) for e in p["engine_types"])
            income = sorted(p["operating_income"])
            out[(
                p["brand"], ", ".join(p["models"]) if p["models"] else None, p["ceo"], p["country"],
                r["headquarters"],
                ", ".join(engine_label[i] for i in ids) if ids else None,
                ",\n".join(p["founders"]) if p["founders"] else None,
                p["foundation"].strftime("%d.%m.") + f"{p['foundation'].year:04d}",
                "Y" if p["ev"] else "N",
                "\n".join(f"{y}: {i}" for y, i in income) if income else None,
            )] += 1
        return out
