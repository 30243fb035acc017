"""Plain-Python statement of the attempts rules, used to check the Spark jobs."""

from __future__ import annotations

import ast
import datetime as dt
import json
import re
import uuid

_PLAIN = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$")
_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$")


def decode(p):
    try:
        v = json.loads(p)
    except ValueError:
        try:
            v = ast.literal_eval(p)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
    return v if isinstance(v, dict) else None


def parse_time(t):
    if t is None:
        return None
    if _ISO.match(t):
        t = t.replace("T", " ")[:-1]
    elif not _PLAIN.match(t):
        return None
    if "." in t:
        head, frac = t.split(".")
        t = head + "." + (frac + "000000")[:6]
    try:
        return dt.datetime.fromisoformat(t)
    except ValueError:
        return None


def reason(row):
    u, p = row["lti_user_id"], row["passback_params"]
    if not u:
        return "empty_user", None
    if not p:
        return "empty_payload", None
    d = decode(p)
    if d is None:
        return "undecodable", None
    if len(u) > 50 or (row["attempt_type"] is not None and len(row["attempt_type"]) > 10):
        return "too_long", None
    return None, d


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else str(v)


def flatten(rows):
    out, rejected = [], []
    for r in rows:
        why, d = reason(r)
        if why:
            rejected.append((*[r[k] for k in ("lti_user_id", "passback_params", "is_correct", "attempt_type", "created_at", "source_file", "pulled_at")], why))
            continue
        out.append(
            {
                "user_id": r["lti_user_id"],
                "oauth_consumer_key": str(uuid.uuid5(uuid.NAMESPACE_DNS, r["lti_user_id"])),
                "lis_result_sourcedid": _text(d.get("lis_result_sourcedid")),
                "lis_outcome_service_url": _text(d.get("lis_outcome_service_url")),
                "is_correct": r["is_correct"],
                "attempt_type": r["attempt_type"],
                "created_at": parse_time(r["created_at"]),
                "source_file": r["source_file"],
                "pulled_at": r["pulled_at"],
                "_p": r["passback_params"],
                "_raw_created": r["created_at"],
            }
        )
    return out, rejected


def load(flat):
    def order(x):
        ic = x["is_correct"]
        return (x["pulled_at"], x["_p"], ic is not None, ic or 0, x["attempt_type"] or "", x["source_file"], x["_raw_created"] or "", x["user_id"])

    seen, out = set(), []
    for x in sorted(flat, key=order):
        if x["created_at"] is not None:
            k = (x["user_id"], x["created_at"])
            if k in seen:
                continue
            seen.add(k)
        out.append(x)
    cols = ["user_id", "oauth_consumer_key", "lis_result_sourcedid", "lis_outcome_service_url", "is_correct", "attempt_type", "created_at"]
    return [(i + 1, *[x[c] for c in cols]) for i, x in enumerate(out)]
