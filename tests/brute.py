"""Plain-Python versions of the ingest rules, to check the Spark jobs against."""

from __future__ import annotations

import html.entities
import re
import xml.etree.ElementTree as ET

KNOWN = {"amp", "lt", "gt", "quot", "apos"} | {html.entities.codepoint2name[c] for c in range(0xA0, 0x100)}
START = re.compile(r"^<(article|inproceedings)[ >/]")


def records(lines):
    """(file, start, end, kind, text) per paper record."""
    out = []
    by_file = {}
    for f, n, t in lines:
        by_file.setdefault(f, []).append((n, t))
    for f, rows in by_file.items():
        rows.sort()
        starts = [i for i, (_, t) in enumerate(rows) if START.match(t)]
        for i, after in zip(starts, starts[1:] + [len(rows)]):
            n, t = rows[i]
            kind = START.match(t).group(1)
            ends = [i] if re.match(r"""^<%s(\s("[^"]*"|'[^']*'|[^>"'])*)?/>""" % kind, t) else [
                j for j in range(i, len(rows)) if f"</{kind}>" in rows[j][1]]
            end = ends[0] if ends else i
            last = end if end < after else i
            out.append((f, n, rows[end][0], kind, "\n".join(r[1] for r in rows[i:last + 1])))
    return out


def _prepare(text):
    def rep(m):
        name = m.group(1)
        if name in ("amp", "lt", "gt", "quot", "apos"):
            return m.group(0)
        if name in KNOWN:
            return "&#%d;" % html.entities.name2codepoint[name]
        return "&#65533;"
    return re.sub(r"&([A-Za-z_][A-Za-z0-9._-]*);", rep, text)


def start_key(text):
    m = re.match(r'^<[A-Za-z][^>]*?\skey\s*=\s*"([^"]*)"', text)
    if not m:
        return None
    raw = m.group(1)
    if any(n not in KNOWN for n in re.findall(r"&([A-Za-z_][A-Za-z0-9._-]*);", raw)):
        return None
    return ET.fromstring("<x>" + _prepare(raw) + "</x>").text or ""


def parse(rec):
    f, s, e, kind, text = rec
    names = re.findall(r"&([A-Za-z_][A-Za-z0-9._-]*);", text)
    bad_entity = any(n not in KNOWN for n in names)
    try:
        root = ET.fromstring(_prepare(text))
    except ET.ParseError:
        return dict(file=f, start=s, kind=kind, early="malformed", pubkey=start_key(text))
    if bad_entity:
        return dict(file=f, start=s, kind=kind, early="bad_entity", pubkey=start_key(text))
    key = root.get("key")
    if key is None:
        return dict(file=f, start=s, kind=kind, early="missing_key", pubkey=None)

    def texts(tags):
        return ["".join(c.itertext()) for c in root if c.tag in tags]

    title = "".join(texts({"title"})) or None
    venue = "".join(texts({"journal", "booktitle"})) or None
    year = "".join(texts({"year"})).strip(" ")
    authors = []
    for a in texts({"author"}):
        if a and a not in authors:
            authors.append(a)
    return dict(file=f, start=s, kind=kind, early=None, pubkey=key, title=title, authors=tuple(authors),
                venue=venue, year=int(year) if re.fullmatch(r"[0-9]{1,9}", year) else None)


def ingest(lines):
    parsed = [parse(r) for r in records(lines)]
    counts = {}
    for p in parsed:
        if p["early"] is None:
            counts[p["pubkey"]] = counts.get(p["pubkey"], 0) + 1
    loaded, rejects = [], []
    for p in parsed:
        reason = p["early"] or ("duplicate_key" if counts[p["pubkey"]] > 1 else None)
        if reason:
            rejects.append((p["file"], p["start"], p["kind"], p["pubkey"], reason))
        else:
            loaded.append((p["pubkey"], p["kind"], p["title"], p["authors"], p["venue"], p["year"]))
    return loaded, rejects


def raw_fields(lines):
    """(file, start, kind, pubkey, title, authors, venue, year_text) per well-formed record without unknown entities."""
    out = []
    for rec in records(lines):
        f, s, e, kind, text = rec
        if any(n not in KNOWN for n in re.findall(r"&([A-Za-z_][A-Za-z0-9._-]*);", text)):
            continue
        try:
            root = ET.fromstring(_prepare(text))
        except ET.ParseError:
            continue

        def texts(tags):
            return ["".join(c.itertext()) for c in root if c.tag in tags]

        out.append((f, s, kind, root.get("key"), "".join(texts({"title"})) or None,
                    tuple(texts({"author"})), "".join(texts({"journal", "booktitle"})) or None,
                    "".join(texts({"year"})) or None))
    return out
