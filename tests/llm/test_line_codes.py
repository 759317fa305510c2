import re

import numpy as np
import pyarrow as pa

from pubflow.llm.line_codes import different_pairs, text_lines


def test_lines_are_found_as_by_splitting():
    rng = np.random.default_rng(7)
    texts = ["".join(rng.choice(list("aB é\n\n \t\r"), rng.integers(0, 30))) for _ in range(500)] + [None, "", "\n", "a\n", "\na"]
    want = [(t, place, words) for t, text in enumerate(texts) for place, line in enumerate((text or "").lower().split("\n"))
            if (words := tuple(re.findall(r"[^\x20\x09-\x0D]+", line)))]
    numbers, found = zip(*text_lines(pa.array(texts)))
    rows = pa.Table.from_batches(found).to_pydict()
    assert list(zip(np.concatenate(numbers), rows["place"], rows["n"])) == [(t, place, len(words)) for t, place, words in want]
    # Lines have the same id exactly if they have the same words.
    assert len(set(rows["id"])) == len({w for *_, w in want}) == len(set(zip(rows["id"], (w for *_, w in want))))


def test_pairs_of_each_line_are_told_apart():
    (_, found), = text_lines(pa.array(["a b a b a\none\nb a"]))
    pairs = different_pairs(found["letters"]).to_pylist()
    assert [len(p) for p in pairs] == [2, 0, 1] and pairs[2][0] in pairs[0]
