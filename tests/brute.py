"""Plain-Python versions of the service's rules, used to check the Spark jobs on small data."""

from __future__ import annotations

import json
import re
import urllib.parse

SPACES = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold(s: str) -> str:
    return s.translate(str.maketrans(UPPER, LOWER))


def like_contains(text: str | None, keyword: str) -> bool:
    """Contiguous match after folding A-Z, with % any run and _ any one character."""
    if text is None:
        return False
    parts = []
    for ch in fold(keyword):
        parts.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return re.search("".join(parts), fold(text), re.S) is not None


def question(payload: str | None) -> str | None:
    """The trimmed question of a /query body, or None when the service rejects it."""
    if payload is None:
        return None
    try:
        body = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(body, dict):
        return None
    q = body.get("query")
    if isinstance(q, bool) or not isinstance(q, (str, int, float)):
        return None
    q = str(q).strip(SPACES)
    return q or None


def rule_keyword(q: str) -> str | None:
    words = [w for w in re.findall(r"[^\W]+", q.lower()) if re.fullmatch(r"[a-z]{4,}", w)]
    return words[-1].rstrip("s") if words else None


def params(query_string: str) -> dict[str, str]:
    out: dict[str, str] = {}
    for piece in query_string.split("&"):
        if not piece:
            continue
        name, _, value = piece.partition("=")
        name = urllib.parse.unquote_plus(name)
        if name not in out:
            out[name] = urllib.parse.unquote_plus(value)
    return out


def page_request(p: dict[str, str], articles, category_key: str | None, keyword_key: str):
    """(page, limit, total, total_pages, ids, error) of one listing call."""
    def number(name, default):
        if name not in p:
            return default
        v = p[name]
        return int(v) if re.fullmatch(r"[0-9]+", v) and int(v) >= 1 else None

    page, limit = number("page", 1), number("limit", 20)
    if page is None or limit is None:
        return (None, None, None, None, None, "invalid page or limit")
    cat = p.get(category_key) if category_key else None
    kw = p.get(keyword_key)
    hits = sorted(
        (
            a["row_id"]
            for a in articles
            if (not cat or a["category"] == cat) and (not kw or like_contains(a["text"], kw))
        ),
        reverse=True,
    )
    total = len(hits)
    pages = 0 if total == 0 else -(-total // limit)
    return (page, limit, total, pages, hits[(page - 1) * limit : page * limit], None)


def repeat_tags(rows, ttl_us: int = 30_000_000) -> dict[int, bool]:
    """rows: (request_id, ts_us, key); returns fresh per request_id."""
    out, last = {}, {}
    for rid, ts, key in sorted(rows, key=lambda r: (r[2], r[1], r[0])):
        fresh = key not in last or ts >= last[key] + ttl_us
        if fresh:
            last[key] = ts
        out[rid] = fresh
    return out
