"""Plain-Python versions of the author, title and network jobs, to check the Spark jobs against."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import regex


def names(paper):
    return list(dict.fromkeys(a for a in paper["authors"] if a))


@cache
def title_words(title):
    return {w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", title)}


def decade(paper):
    year = (paper["year"] or "").strip(" ")
    return int(year) // 10 * 10 if re.fullmatch(r"[0-9]{1,9}", year) else None


def unified_names(papers):
    """(key, kind): the list with common names."""
    fold = lambda name: " ".join(unicodedata.normalize("NFC", name).casefold().split())
    counts = Counter(name for p in papers for name in names(p))
    common = {}
    for name in sorted(counts, key=lambda x: (-counts[x], x.encode())):
        common.setdefault(fold(name), name)
    return {(p["_id"], p["kind"]): list(dict.fromkeys(common[fold(a)] for a in names(p))) for p in papers}


def pageranks(papers):
    neighbours = defaultdict(set)
    for p in papers:
        for a in names(p):
            neighbours[a].update(b for b in names(p) if b != a)
    n = len(neighbours)
    rank = dict.fromkeys(neighbours, 1 / n) if n else {}
    for _ in range(150):
        lone = sum(rank[a] for a, others in neighbours.items() if not others)
        rank = {a: 0.15 / n + 0.85 * (sum(rank[b] / len(neighbours[b]) for b in others) + lone / n) for a, others in neighbours.items()}
    return rank


def rising_words(papers):
    totals, used = Counter(), Counter()
    for p in papers:
        if decade(p) is not None and p["title"] is not None:
            totals[decade(p)] += 1
            used.update((decade(p), w) for w in title_words(p["title"]))
    rows = defaultdict(list)
    for (d, w), count in used.items():
        if totals[d - 10]:
            gain = Fraction(count, totals[d]) - Fraction(used[d - 10, w], totals[d - 10])
            if gain > 0:
                rows[d].append((-gain, w.encode(), w, count))
    return {(d, w): (count, float(-gain), k) for d, found in rows.items() for k, (gain, _, w, count) in enumerate(sorted(found)[:20], 1)}


def venue_areas(papers, taxonomy):
    works_in, members = defaultdict(set), defaultdict(set)
    for p in papers:
        if p["booktitle"] in taxonomy:
            for a in names(p):
                works_in[a].add(taxonomy[p["booktitle"]])
        elif p["booktitle"] is not None:
            members[p["booktitle"]].update(names(p))
    out = {}
    for venue, authors in members.items():
        votes = Counter(area for a in authors for area in works_in[a])
        best = min(votes, key=lambda area: (-votes[area], area)) if votes else None
        out[venue] = (len(authors), best, votes[best] if votes else 0)
    return out


def predicted_areas(papers, taxonomy):
    """_id: (area, probability)."""
    titled = [(p, taxonomy.get(p["booktitle"], "UNKNOWN"), title_words(p["title"])) for p in papers if p["title"] is not None]
    training = [(area, words) for _, area, words in titled if area != "UNKNOWN"]
    sizes = Counter(area for area, _ in training)
    counts = Counter((w, area) for area, words in training for w in words)
    vocabulary = {w for w, _ in counts}
    used = Counter()
    for (_, area), count in counts.items():
        used[area] += count
    out = {}
    for p, area, words in titled:
        if area == "UNKNOWN" and training:
            scores = {r: math.log((sizes[r] + 1) / (len(training) + len(sizes))) + sum(
                math.log((counts[w, r] + 1) / (used[r] + len(vocabulary))) for w in words & vocabulary) for r in sizes}
            best = min(scores, key=lambda r: (-scores[r], r))
            out[p["_id"]] = (best, 1 / sum(math.exp(s - scores[best]) for s in scores.values()))
    return out


def version_pairs(articles, conference):
    """(conference key, journal key): (overlap, shared authors)."""
    of = defaultdict(list)
    for p in articles:
        for a in names(p):
            of[a].append(p)
    out = {}
    for p in conference:
        for q in {id(q): q for a in names(p) for q in of[a]}.values():
            x, y = title_words(p["title"] or ""), title_words(q["title"] or "")
            if x and y and 5 * len(x & y) >= 4 * len(x | y):
                out[p["_id"], q["_id"]] = (len(x & y) / len(x | y), len(set(names(p)) & set(names(q))))
    return out


def communities(papers):
    """author: (least name, members)."""
    ties, label = Counter(), {}
    for p in papers:
        own = sorted(names(p), key=str.encode)
        label.update((a, a) for a in own)
        for k, a in enumerate(own):
            for b in own[k + 1 :]:
                ties[a, b] += 10**9 // (len(own) - 1)
    closest = {}
    for (a, b), tie in ties.items():
        for x in (a, b):
            closest[x] = max(closest.get(x, (0,)), (tie, a.encode(), b.encode()))
    changed = True
    while changed:
        changed = False
        for _, a, b in closest.values():
            a, b = a.decode(), b.decode()
            least = min(label[a], label[b], key=str.encode)
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    sizes = Counter(label.values())
    return {a: (c, sizes[c]) for a, c in label.items()}
