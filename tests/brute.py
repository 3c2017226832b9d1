"""Plain-Python versions of the jobs, written independently, for the tests."""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

from langpulse.schemas import POST_FIELDS, USER_FIELDS

INT64 = (-(2**63), 2**63 - 1)


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def is_wrapper(line: str, root: str) -> bool:
    s = line.strip()
    return (s == "" or (s.startswith("<?xml") and s.endswith("?>")) or s in (f"<{root}>", f"</{root}>")
            or (s.startswith("<!--") and s.endswith("-->")))


def _int(v):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    n = int(v)
    return n if INT64[0] <= n <= INT64[1] else None


def parse_dump(tables_dir: str, name: str, fields, root: str):
    rows, rejects = [], []
    for r in table(tables_dir, name):
        line = r["line"]
        if is_wrapper(line, root):
            continue
        try:
            el = ET.fromstring(line.strip())
        except ET.ParseError:
            rejects.append((r["line_id"], line))
            continue
        if el.tag != "row" or _int(el.attrib.get("Id")) is None:
            rejects.append((r["line_id"], line))
            continue
        out = {"line_id": r["line_id"]}
        for n, t in fields:
            v = el.attrib.get(n)
            out[n] = _int(v) if t.typeName() == "long" else v
        rows.append(out)
    return rows, rejects


def posts(tables_dir: str):
    return parse_dump(tables_dir, "post_xml", POST_FIELDS, "posts")


def users(tables_dir: str):
    return parse_dump(tables_dir, "user_xml", USER_FIELDS, "users")


def profiles(tables_dir: str):
    good, bad = [], []
    for r in table(tables_dir, "profile_dump"):
        try:
            p = json.loads(r["line"])
        except ValueError:
            p = None
        if isinstance(p, dict):
            good.append((r["line_no"], p))
        else:
            bad.append((r["line_no"], r["line"]))
    return good, bad


def id_text(v):
    return None if v is None else str(v)


def join_list(xs):
    if xs is None:
        return None
    return ";".join(id_text(x) for x in xs if x is not None)


def tags_of(t):
    return [] if t is None else [p for p in t.split("|") if p != ""]
