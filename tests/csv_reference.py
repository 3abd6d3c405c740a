"""A plain-Python reading of the CSV export rules, used to check the Spark parser.

It walks each line character by character (no regular expressions), so it is
an independent statement of the same rules.
"""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

MISSING = {"", "NA", "nan", "N/A", "null"}
WHITE = "\t\n\x0b\x0c\r\x85                 　 "


def split_line(line: str):
    """Fields of a strict RFC 4180 record, or None when the quoting is bad."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append(("q", "".join(buf)))
            i = j + 1
            if i < n and line[i] != ",":
                return None
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            fields.append(("u", line[i:j]))
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(("u", ""))
            return fields


def value(field):
    kind, text = field
    return None if text in MISSING else text


def as_int(text, bits):
    if text is None:
        return True, None
    t = text[1:] if text.startswith("-") else text
    if not t or not all(c.isdigit() or c == "." for c in t) or t.count(".") > 1:
        return False, None
    if t.startswith(".") or t.endswith("."):
        return False, None
    try:
        d = Decimal(text)
    except InvalidOperation:
        return False, None
    if d != d.to_integral_value():
        return False, None
    v = int(d)
    if not -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return False, None
    return True, v


def as_rating(text):
    if text is None:
        return True, None
    ok, _ = as_int(text.replace(".", "", 1), 64) if text.count(".") <= 1 else (False, None)
    if not ok:
        return False, None
    d = Decimal(text)
    if d != d.quantize(Decimal("0.1")) or abs(d) >= 10:
        return False, None
    return True, d.quantize(Decimal("0.1"))


def parse(lines, prefix, spec, limits, lower_header, required=()):
    """(accepted rows as dicts, rejected line ids) for files starting with prefix."""
    by_file = {}
    for r in lines:
        if r["file"].startswith(prefix):
            by_file.setdefault(r["file"], []).append(r)
    accepted, rejected = [], []
    for file, rows in by_file.items():
        rows.sort(key=lambda r: r["line_no"])
        header = None
        for r in rows:
            if r["line_no"] == 1:
                names = r["line"].lstrip("﻿").split(",")
                header = [(x.strip(WHITE).lower() if lower_header else x.strip(WHITE)) for x in names]
                continue
            if r["line"].strip(WHITE) == "":
                continue
            fields = split_line(r["line"])
            if header is None or fields is None or len(fields) != len(header) or len(header) != len(spec):
                rejected.append(r["line_id"])
                continue
            row = dict(zip(header, [value(f) for f in fields]))
            out, good = {"file": file, "line_no": r["line_no"]}, True
            for name, kind in spec.items():
                if name not in row:
                    good = False
                    break
                v = row[name]
                if kind == "int":
                    ok, v = as_int(v, 32)
                elif kind == "bigint":
                    ok, v = as_int(v, 64)
                elif kind == "rating":
                    ok, v = as_rating(v)
                else:
                    ok = True
                if not ok or (name in limits and v is not None and len(v) > limits[name]):
                    good = False
                    break
                out[name] = v
            if good and all(out.get(n) is not None for n in required):
                accepted.append(out)
            else:
                rejected.append(r["line_id"])
    return accepted, rejected


CATALOGUE_SPEC = {
    "movie_id": "text", "movie_name": "text", "year": "int", "certificate": "text",
    "runtime": "text", "genre": "text", "rating": "rating", "director": "text",
    "director_id": "text", "star": "text", "star_id": "text", "votes": "int",
    "gross_in_dollars": "bigint",
}
CATALOGUE_LIMITS = {"movie_id": 20, "movie_name": 100, "certificate": 100, "runtime": 50,
                    "director_id": 70, "star": 400, "star_id": 1000}
AWARDS_SPEC = {
    "nomid": "text", "ceremony": "int", "year": "text", "class": "text",
    "canonicalcategory": "text", "category": "text", "film": "text", "filmid": "text",
    "name": "text", "nomineeids": "text", "winner": "text",
}
AWARDS_LIMITS = {"year": 20, "nomid": 20, "film": 200, "filmid": 20, "nomineeids": 150}


def winner_flag(text):
    """The loose winner rule, in plain Python."""
    if text is None:
        return 0
    s = text.strip(WHITE).lower()
    if s in ("true", "1", "yes", "y"):
        return 1
    if s in ("false", "0", "no", "n", ""):
        return 0
    return 1 if ("true" in s or "win" in s or "1" in s) else 0
