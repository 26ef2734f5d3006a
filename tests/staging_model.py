"""A plain-Python model of the staging rules, used as a brute-force check.

It walks each file's lines one by one, splitting with an explicit quote state
machine, so it shares no code or regular expression with the Spark operators.
"""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd

from orderlens.contracts import COLUMN_TYPES, CONTRACT_COLUMNS

BOM = "﻿"


def split_csv(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def unquote(f: str) -> str:
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        return f[1:-1].replace('""', '"')
    return f


def drop_cr(s: str) -> str:
    return s[:-1] if s.endswith("\r") else s


def parse_int(t: str):
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        return v if -2**63 <= v < 2**63 else None
    return None


def parse_num(t: str):
    if re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", t):
        return float(t)
    return None


def parse_ts(t: str):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})"
                     r"(?:\.([0-9]{1,6}))?(?:[+-][0-9]{2}:[0-9]{2}| UTC)?", t)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s),
                           int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def parse(t, type_name):
    if t is None:
        return None
    if type_name in ("bigint", "int"):
        v = parse_int(t)
        if type_name == "int" and v is not None and not (-2**31 <= v < 2**31):
            return None
        return v
    if type_name == "double":
        return parse_num(t)
    if type_name == "timestamp_ntz":
        return parse_ts(t)
    return t


class Staging:
    def __init__(self, root: str):
        self.files = pd.read_parquet(f"{root}/landing_files.parquet")
        lines = pd.read_parquet(f"{root}/landing_lines.parquet")
        self.lines = {p: g.sort_values("line_no") for p, g in lines.groupby("path")}
        self.checked = {}
        for r in self.files.itertuples():
            if not r.path.endswith(".csv"):
                continue
            self.checked[r.path] = self._check(r)

    def _check(self, r):
        dataset = r.path.split("/")[1] if "/" in r.path else None
        g = self.lines.get(r.path)
        header_no, names = None, None
        if g is not None:
            for ln, text in zip(g.line_no, g.line):
                t = drop_cr(text)
                if t.startswith(BOM):
                    t = t[1:]
                if t != "":
                    header_no, names = ln, [unquote(f) for f in split_csv(t)]
                    break
        contract = list(CONTRACT_COLUMNS.get(dataset, ()))
        if names is None:
            status, missing, extra = "error", None, None
        else:
            missing = sorted(set(contract) - set(names))
            dupes = {n for n in names if names.count(n) > 1}
            extra = sorted((set(names) - set(contract)) | dupes)
            status = "validated" if not missing and not extra else "rejected"
        return dict(path=r.path, dataset=dataset, batch_id=r.batch_id,
                    file_name=r.path.split("/")[-1], header_no=header_no, names=names,
                    status=status, missing=missing, extra=extra)

    def data_lines(self, path):
        c = self.checked[path]
        g = self.lines.get(path)
        if g is None or c["header_no"] is None:
            return []
        out = []
        for ln, text in zip(g.line_no, g.line):
            if ln > c["header_no"] and drop_cr(text) != "":
                out.append((ln, text, drop_cr(text)))
        return out

    def loaded(self, dataset):
        rows = []
        types = {k: v.simpleString() for k, v in COLUMN_TYPES[dataset].items()}
        for path, c in self.checked.items():
            if c["status"] != "validated" or c["dataset"] != dataset:
                continue
            for ln, _, text in self.data_lines(path):
                fields = split_csv(text)
                if len(fields) != len(c["names"]):
                    continue
                by_name = {n: unquote(f) for n, f in zip(c["names"], fields)}
                row = {}
                for col in CONTRACT_COLUMNS[dataset]:
                    t = by_name[col]
                    row[col] = parse(t if t != "" else None, types[col])
                    row["_text_" + col] = t if t != "" else None
                row["source_file"], row["line_no"] = path, ln
                rows.append(row)
        return rows

    def quarantine(self):
        out = []
        for path, c in self.checked.items():
            for ln, raw, text in self.data_lines(path):
                if c["status"] == "rejected":
                    out.append((path, ln, raw, "rejected_file"))
                elif c["status"] == "validated" and len(split_csv(text)) != len(c["names"]):
                    out.append((path, ln, raw, "field_count"))
        return out
