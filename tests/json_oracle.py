"""Flattening and value rules on one machine, to check the Spark jobs on small tables.

It shares no code with the library.  Entity lists are given to it, see ``test_responses``."""

from __future__ import annotations

import json
import math

META = ("ingested_at", "space_id", "service_period_start_ms", "service_period_end_ms", "entity_index")


def leaves(obj, prefix=()):
    for k, v in obj.items():
        p = prefix + (k,)
        if isinstance(v, dict):
            yield from leaves(v, p)
        else:
            yield p, v


def get_path(obj, path):
    cur = obj
    for k in path:
        if not isinstance(cur, dict) or k not in cur:
            return None
        cur = cur[k]
    return cur


def iso(ts):
    import datetime as dt
    u = ts.astimezone(dt.timezone.utc)
    s = u.strftime("%Y-%m-%dT%H:%M:%S")
    if u.microsecond:
        s += f".{u.microsecond:06d}"
    return s + "+00:00"


def num_text(x):
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, int):
        return str(x)
    r = repr(float(x))
    if "e" in r or "E" in r:
        from decimal import Decimal
        r = format(Decimal(r), "f")
    if "." in r:
        r = r.rstrip("0").rstrip(".")
    return r


def text_of(v):
    if v is None or isinstance(v, dict):
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, (bool, int, float)):
        return num_text(v)
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def history_row(resp, idx, rec):
    def s(path):
        v = get_path(rec, path) if isinstance(rec, dict) else None
        return v if isinstance(v, str) else None

    def integer(path):
        v = get_path(rec, path) if isinstance(rec, dict) else None
        return v if isinstance(v, int) and not isinstance(v, bool) else None

    def number(path):
        v = get_path(rec, path) if isinstance(rec, dict) else None
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v) else None

    tags = get_path(rec, ("tags",)) if isinstance(rec, dict) else None
    if not (isinstance(tags, list) and all(isinstance(t, str) for t in tags)):
        tags = None
    return {
        "ingested_at": iso(resp["ingested_at"]), "space_id": resp["space_id"],
        "service_period_start_ms": resp["service_period_start_ms"], "service_period_end_ms": resp["service_period_end_ms"],
        "entity_index": idx, "id": s(("id",)), "name": s(("name",)), "owner_id": s(("owner", "id")),
        "owner_name": s(("owner", "name")), "tags": tags, "type": s(("type",)), "usage_credits": number(("usage", "credits")),
        "usage_lastUsedAt": integer(("usage", "lastUsedAt")), "usage_runs": integer(("usage", "runs")),
        "response_json": resp["payload"] if idx < 0 else None,
    }


def responses_to_rows(responses):
    out = []
    for r in responses:
        _, recs = r["found"]
        if not recs:
            out.append(history_row(r, -1, None))
        for i, (_, rec) in enumerate(recs):
            out.append(history_row(r, i, rec))
    return out
