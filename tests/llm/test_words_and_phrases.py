"""Spelling variants and phrases against plain versions that compare and count everything. All texts are made up."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from pubflow.llm import collocations, spelling

DOCS = "doc_id long, text string, lang string, word string"


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k:] == b[k + 1 :] or a[k + 1 :] == b[k + 1 :]


def plain_variants(docs, every):
    lower = str.maketrans(spelling.CAPITALS, spelling.CAPITALS.lower())
    counts = Counter()
    for doc_id, text, *_ in docs:
        for run in re.findall(spelling.LETTERS, text or ""):
            run = run.translate(lower)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if every and doc_id is not None and h % every == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    out = {}
    for w, n in words.items():
        others = sorted((x for x in words if near(w, x)), key=lambda x: (-words[x], x))
        form = others[0] if others and words[others[0]] >= 5 * n else None
        out[w] = (form, n, len(others), words.get(form))
    def root(w):
        return root(out[w][0]) if out[w][0] else w
    return {w: (form, root(w), *rest) for w, (form, *rest) in out.items()}


@pytest.mark.parametrize("every", [None, 3])
def test_variants(spark, every):
    rng = random.Random(5)
    stems = ["".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(60)]
    docs = [(k, " ".join(rng.choice(stems[: 4 + k % 57]).title() for _ in range(60)), None, "x") for k in range(150)]
    docs += [(None, "Colour " * 9, None, None), (3, None, None, None), (4, "", None, None), (5, "colours " * 50 + "colourss " * 300, None, None)]
    rows = spelling.group_variants(spark.createDataFrame(docs, DOCS), every).collect()
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    want = plain_variants(docs, every)
    assert found == want and len(rows) == len(want)
    assert any(form for form, *_ in want.values())
    assert every or found["colour"][:2] == ("colours", "colourss")


def test_no_documents_give_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], DOCS), 199).count() == 0
    assert collocations.find_phrases(spark.createDataFrame([], DOCS)).count() == 0


def plain_phrases(docs, most):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, _ in docs:
        lang = lang or "und"
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= 100}
        inner = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= found[p[i:j]]}
        rows = []
        for p, a in candidates.items():
            if p not in inner:
                score, k = min((1000 * a * sizes[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, sizes[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def test_phrases(spark):
    rng = random.Random(7)
    words = ["Über", "the", "of", "New", "york", "a", "(b)", "ß", "é" * 50] + [f"w{k}" for k in range(30)]
    def text():
        said = [rng.choice(words[: rng.choice((3, 9, 39))]) for _ in range(rng.randint(0, 60))]
        said[3:3] = rng.choice((["in", "New", "York", "city"], ["as", "well", "as"], ["a", "a", "a", "a"]))
        return "".join(w + rng.choice((" ", " ", "  ", "\t", " ", ", ", "\n", " ")) for w in said)
    docs = [(k, text(), rng.choice(("en", "en", "de", None, "und")), "x") for k in range(3000)] + [(1, None, "en", None), (2, "", None, None)]
    found = spark.createDataFrame(docs, DOCS).repartition(5)
    assert sorted(tuple(r) for r in collocations.find_phrases(found, 300).collect()) == plain_phrases(docs, 300)


def test_tiles_and_sorted_pairs_count_alike():
    rng = np.random.default_rng(3)
    ranked = rng.integers(0, 1 << 63, collocations.RANKED, dtype=np.uint64)
    keys = np.concatenate((ranked, rng.integers(0, 1 << 63, 50, dtype=np.uint64)))
    # Low ranks are met so often that their tile is dense; others are not.
    left, right = (keys[np.minimum(rng.geometric(0.01, 200_000), len(keys) - 1)] for _ in "ab")
    left[:500], right[:500] = keys[-500:], keys[:500]
    counter = collocations.PairCounter(ranked)
    counter.add(left, right)
    assert counter.tiles and counter.waiting
    found = Counter()
    for batch in (counter.sorted_pairs(), *counter.tile_pairs()):
        for a, b, n in zip(*(c.to_numpy() for c in batch.columns)):
            found[int(np.uint64(a.view(np.uint64))), int(np.uint64(b.view(np.uint64)))] += int(n)
    assert found == Counter(zip(left.tolist(), right.tolist()))
