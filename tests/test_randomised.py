"""Randomised inputs (made up for the tests) against plain-Python versions of the rules."""

import datetime as dt
import random

from pubflow.plans import updates
from pubflow.sources.dump import scan_records
from pubflow.sources.tables import AREA_UPDATES_SCHEMA, DUMP_LINES_SCHEMA
from tests import brute

AREAS = ["Database", "Theory", "Systems", "ML-AI", "UNKNOWN", None, "database", ""]


def random_log(rng, n=400):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(20)}"
        c = base + dt.timedelta(hours=rng.randrange(200))
        r = c + dt.timedelta(hours=rng.randrange(100))
        rows.append((i, key, rng.choice(AREAS), c, r, f"cur{rng.randrange(5)}"))
        if rng.random() < 0.1:
            rows.append(rows[-1])
    return rows


def brute_late(rows):
    valid = {r[0]: r for r in rows if r[2] is None or r[2] in AREAS[:5]}
    out = []
    for x in valid.values():
        ys = [y[0] for y in valid.values() if y[1] == x[1] and y[3] > x[3] and y[4] < x[4]]
        if ys:
            out.append((x[0], x[1], x[3], x[4], min(ys)))
    return sorted(out)


def test_late_changes_match_brute_force(spark):
    rng = random.Random(7)
    for _ in range(3):
        rows = random_log(rng)
        df = spark.createDataFrame(rows, AREA_UPDATES_SCHEMA)
        for width in (3_600_000_000, 7_200_000_000 * 24, 10 ** 15):
            got = sorted(
                (r["update_id"], r["pubkey"], r["changed_at"], r["received_at"], r["overtaken_by"])
                for r in updates.late_area_updates(df, width).collect()
            )
            want = [(a, b, c.replace(tzinfo=None), d.replace(tzinfo=None), e) for a, b, c, d, e in brute_late(rows)]
            got = [(a, b, c.replace(tzinfo=None), d.replace(tzinfo=None), e) for a, b, c, d, e in got]
            assert got == want


def random_dump(rng, records=60):
    lines = ['<?xml version="1.0"?>', "<bibliography>"]
    for i in range(records):
        kind = rng.choice(["article", "inproceedings", "www", "book"])
        shape = rng.random()
        if shape < 0.1:
            lines.append(f'<{kind} key="k{i}"/>')
        elif shape < 0.3:
            lines.append(f'<{kind} key="k{i}"><author>A{i}</author><title>key="x" t</title></{kind}>')
        else:
            lines.append(f'<{kind} mdate="2020-01-01" key="k{i}">')
            for j in range(rng.randrange(6)):
                lines.append(f"<author>A{i}-{j}</author>")
            lines.append("<title>T</title>")
            lines.append(f"</{kind}>")
    lines.append("</bibliography>")
    return lines


def test_record_scan_matches_brute_force_for_random_blocks(spark):
    rng = random.Random(11)
    lines = []
    for f in range(3):
        lines += [(f"f{f}.xml", i + 1, t) for i, t in enumerate(random_dump(rng))]
    df = spark.createDataFrame(lines, DUMP_LINES_SCHEMA)
    want = sorted((f, s, e, k) for f, s, e, k, _ in brute.records(lines))
    for block in (2, 5, 13, 1000):
        got = sorted(tuple(r) for r in scan_records(df, lines_per_block=block).select(
            "file_name", "start_line", "end_line", "kind").collect())
        assert got == want


def test_late_changes_of_one_busy_key_with_ties_and_old_times(spark):
    rng = random.Random(11)
    base = dt.datetime(1969, 12, 31, 23, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        key = "hot" if i % 5 else f"k{i % 3}"
        c = base + dt.timedelta(minutes=rng.randrange(120))
        r = base + dt.timedelta(minutes=rng.randrange(240))
        rows.append((i, key, rng.choice(AREAS), c, r, "cur"))
    df = spark.createDataFrame(rows, AREA_UPDATES_SCHEMA)
    for width in (60_000_000, 10 ** 15):
        got = sorted(
            (r["update_id"], r["pubkey"], r["changed_at"], r["received_at"], r["overtaken_by"])
            for r in updates.late_area_updates(df, width).collect()
        )
        want = [(a, b, c.replace(tzinfo=None), d.replace(tzinfo=None), e) for a, b, c, d, e in brute_late(rows)]
        got = [(a, b, c.replace(tzinfo=None), d.replace(tzinfo=None), e) for a, b, c, d, e in got]
        assert len(want) > 50 and got == want


def test_curator_delays_match_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(600):
        c = base + dt.timedelta(hours=rng.randrange(1000))
        r = c + dt.timedelta(minutes=rng.randrange(-30, 3000))  # some arrive before their change time
        who = "busy" if i % 3 else rng.choice(["ann", "bob", None])
        rows.append((i, f"k{i % 40}", rng.choice(AREAS), c, r, who))
        if rng.random() < 0.1:
            rows.append(rows[-1])
    got = {r["changed_by"]: r for r in updates.curator_delays(spark.createDataFrame(rows, AREA_UPDATES_SCHEMA)).collect()}
    valid = {r[0]: r for r in rows if r[2] is None or r[2] in AREAS[:5]}
    per = {}
    for r in valid.values():
        per.setdefault(r[5], []).append((r[4] - r[3]).total_seconds())
    assert set(got) == set(per)
    for who, ds in per.items():
        g, ds = got[who], sorted(ds)
        assert g["changes"] == len(ds) and g["max_delay_s"] == ds[-1]
        assert g["before_change"] == sum(1 for x in ds if x < 0)
        assert abs(g["avg_delay_s"] - sum(ds) / len(ds)) < 1e-6
        for p, v in ((0.5, g["p50_delay_s"]), (0.9, g["p90_delay_s"])):
            assert v in ds
            assert sum(1 for x in ds if x <= v) >= p * len(ds) - 1 and sum(1 for x in ds if x < v) <= p * len(ds) + 1
