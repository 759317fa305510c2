"""Each text operator against a plain computation, on small rows made up for the tests."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from pubflow.llm import (
    byte_bpe, line_dedup, mixing, neighbours, ngram_join, personal_data, quality_classifier, quality_rules, secret_scan, toxicity,
)
from pubflow.llm.spans import written_form

SCHEMA = "doc_id long, text string, source string, lang string, n_chars int"


def words(seed: int, n: int) -> list[str]:
    """Invented words, always the same for a seed."""
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


def table(spark, texts):
    return spark.createDataFrame([(k, t, f"s{(k or 0) % 3}", "en", 0) for k, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a repeated row, a null id and null source, and one very long text."""
    rows = [(1, None), (2, ""), (3, "same row here " * 4), (3, "same row here " * 4), (None, "no id at all"), (4, "long " * 40_000), (5, " \n\t ")]
    return table(spark, rows).withColumn("source", F.when(F.col("doc_id") > 2, F.col("source")))


def test_near_duplicates_match_all_pairs(spark):
    texts = []
    for base in range(6):
        own = words(base, 120)
        for copy in range(8):
            edited = list(own)
            for at in np.random.default_rng(copy).integers(0, 120, copy):
                edited[at] = f"x{base}{copy}{at}"
            texts.append(" ".join(edited))
    texts += ["", "two words", "TWO words", texts[0].upper()]

    def shingles(text):
        w = text.lower().split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}

    sets = [shingles(t) for t in texts]
    label = list(range(len(sets)))
    for _ in label:
        for a, b in combinations(range(len(sets)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.group_similar(table(spark, enumerate(texts))).collect()}
    assert found == {k: (len(s), label[k]) for k, s in enumerate(sets)}


def test_near_copies_of_frequent_passages_match_all_pairs(spark):
    # More sets share each shingle than count as rare, so pairs of shingles are indexed.
    own, rows = words(8, 120), []
    for k in range(3 * ngram_join.FREQUENT):
        said = list(own)
        for at in range(0, k % 7):
            said[at * 15 + k % 11] = f"x{k}x{at}"
        rows.append((k, " ".join(said)))
    sets = {k: {tuple(t.split()[i : i + 5]) for i in range(116)} for k, t in rows}
    least = {k: k for k in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    found = {r.doc_id: r.component_id for r in ngram_join.group_similar(table(spark, rows)).collect()}
    assert found == least and len(set(least.values())) > 1


def test_long_runs_of_one_word_are_judged(spark):
    rows = spark.createDataFrame([(1, "spam " * 200_000, "a", "en"), (2, "Clear words, each said once.", "a", "en"), (3, None, None, None)], "doc_id long, text string, source string, lang string")
    features = {r.doc_id: r.f for r in rows.select("doc_id", quality_classifier.features(F.col("text")).alias("f")).collect()}
    stutter = quality_classifier.FEATURES.index("stutter")
    assert features[1][stutter] == 1 and features[2][stutter] == 0 and features[3][stutter] == 0
    judged = quality_classifier.judge(rows, quality_classifier.TextClassifier([0.0] * len(features[1]), 1.0, 0.5))
    assert judged.count() == 3


def test_line_removal_with_columns_named_like_its_own(spark):
    # The second line is too short for any edit, but repeats as it is.
    rows = spark.createDataFrame([(1, "Share this page\nfirst", 7, "p"), (2, "share  this page\nsecond", 8, "q")], "doc_id long, text string, row int, place string")
    found = sorted(tuple(r) for r in line_dedup.drop_repeated_lines(rows).collect())
    assert found == [(1, "Share this page\nfirst", 7, "p", 0), (2, "second", 8, "q", 1)]


def test_one_of_each_group_stays(spark):
    text = " ".join(words(1, 50))
    kept = ngram_join.keep_one(table(spark, [(1, text), (2, text), (3, " ".join(words(2, 50))), (4, None)]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_encoding_matches_a_public_tokenizer(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    public = tiktoken.Encoding("own", pat_str=byte_bpe.PIECE, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", "I've 12 apples   and\n\n Äpfel 🙂🙂", "<|endoftext|>", "z" * 5000, "ab" * 3000, "\x00  x"]
    coded = byte_bpe.encode_documents(table(spark, enumerate(texts)), ranks)
    for r in coded.withColumn("back", byte_bpe.decoder(ranks)(F.col("ids"))).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == public.encode_ordinary(text)
        assert bytes(r.back).decode() == text


def test_each_text_is_encoded_once(spark):
    ranks = {bytes([b]): b for b in range(256)}
    ids = byte_bpe.encode_documents(table(spark, [(1, "ab")]), ranks).select("ids", byte_bpe.decoder(ranks)("ids").alias("back"))
    steps = ids._jdf.queryExecution().executedPlan().toString()
    assert steps.count("encode(coalesce(") == 1
    assert [tuple(map(bytes, r)) for r in ids.collect()] == [(b"a\0\0\0b\0\0\0", b"ab")]


def test_words_in_use_are_remembered_while_others_are_forgotten(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 40)
    own = byte_bpe.Encoder({bytes([b]): b for b in range(256)})
    encoded, fold = [], own.fold
    monkeypatch.setattr(own, "fold", lambda pieces: encoded.extend(pieces) or fold(pieces))
    for k in range(100):
        text = f"often {chr(97 + k // 26)}{chr(97 + k % 26)}"
        assert own.encode([text]) == [np.frombuffer(text.encode(), np.uint8).astype("<u4").tobytes()]
    assert encoded.count(b"often") == 1 and len(own.known) + len(own.earlier) <= 44


def test_secrets(spark):
    # These credentials are made up for the test.
    identifier, secret = "AKIA" + "Q7" * 8, "aB3d" * 10
    texts = [f"key {identifier} goes with {secret} at https://store.example.org now", f"only {secret} here", 'Password: "hunter22" token=abc', "f" * 24]
    found = {r.doc_id: r.s for r in secret_scan.scan_secrets(table(spark, enumerate(texts))).select(
        "doc_id", written_form(F.concat("strong", "linked")).alias("s")).collect()}
    assert found == {0: "access:4:24,secret:35:75,endpoint:79:104", 1: "", 2: "assign:0:19", 3: "hex:0:24"}


def test_personal_data(spark):
    # These addresses and numbers are made up for the test.
    texts = ["mail jo.do@mail.example.org or +1 (555) 010-9999", "at 10.0.0.1 not 10.0.0.999", "card 4111 1111 1111 1111", "card 4111 1111 1111 1112", "1 " * 30_000]
    found = {r.doc_id: r.s for r in personal_data.find_personal_data(table(spark, enumerate(texts)), personal_data.SpanSelector()).select(
        "doc_id", written_form(F.col("strict")).alias("s")).collect()}
    assert found == {0: "email:5:27,phone:31:48", 1: "ip:3:11", 2: "card:5:24", 3: "", 4: ""}


def test_local_phone_numbers_are_selected(spark):
    # These numbers are made up for the test.
    texts = []
    for k in range(600):
        tail = f"{100 + k % 900} {1000 + 7 * k}"
        texts += [f"call +1 555 {tail} today", f"phone: 555 {tail}", f"on 2004-05-{10 + k % 20} item {k + 10} of {10**15 + k}"]
    docs = table(spark, enumerate(texts))
    asked = table(spark, [(1, "call 555 010 9999 today"), (2, "on 2004-05-17 item"), (3, "none")])
    found = personal_data.find_personal_data(asked, personal_data.train(docs)).select("doc_id", written_form(F.col("selected")).alias("s")).collect()
    assert {r.doc_id: r.s for r in found} == {1: "number:5:17", 2: "", 3: ""}


def test_repeated_lines(spark):
    line, other = " ".join(words(3, 40)), " ".join(words(4, 40))
    near = line + "x"
    rows = table(spark, [(1, f"{line}\nshort"), (2, f"{other}\n{line.upper()}\nshort"), (3, near), (4, None)])
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(rows).collect()}
    assert found[1] == f"{line}\nshort" and found[2] == other and found[4] is None
    assert found[3] == ""


def test_lines_with_up_to_a_fifth_of_their_words_edited_are_repeats(spark):
    rows, gone = [], set()
    for seed, (n, edits) in enumerate([(5, 1), (10, 1), (10, 2), (10, 3), (20, 4), (40, 1), (40, 8), (40, 9), (200, 40)] * 5):
        own = words(100 + seed, n)
        edited = list(own)
        for at in np.random.default_rng(seed).choice(n, edits, replace=False):
            edited[at] = f"x{seed}x{at}"
        rows += [(2 * seed, " ".join(own)), (2 * seed + 1, " ".join(edited))]
        gone |= {2 * seed + 1} if 5 * edits <= n else set()
    # Words left out or put in count as edits too.
    own = words(99, 40)
    rows += [(1000, " ".join(own)), (1001, " ".join(own[8:])), (1002, " ".join(["new"] * 9 + own[:31] + ["more"] * 9))]
    found = line_dedup.drop_repeated_lines(table(spark, rows)).where("removed > 0").collect()
    assert {r.doc_id for r in found} == gone | {1001}


def test_long_lines_without_common_words_are_told_apart_before_they_are_compared(spark):
    own = words(300, 200)
    texts = [" ".join(own), " ".join(words(301, 200)), " ".join(["new"] * 40 + own[40:]), " ".join(own[:90])]
    lines = line_dedup.occurrences(table(spark, enumerate(texts)).withColumn("row", F.col("doc_id")))
    met = lines.alias("x").join(lines.alias("y"), F.expr(f"x.doc_id < y.doc_id and {line_dedup.possible('x', 'y')}"))
    assert [tuple(r) for r in met.select("x.doc_id", "y.doc_id").collect()] == [(0, 2)]


def test_lines_on_both_sides_of_the_long_ones_limit_meet(spark):
    own = words(302, line_dedup.LONG + 10)
    rows = table(spark, [(1, " ".join(own)), (2, " ".join(own[:-20])), (3, " ".join(words(303, 90)))])
    found = line_dedup.drop_repeated_lines(rows).where("removed > 0").collect()
    assert [r.doc_id for r in found] == [2]


def test_a_word_put_into_a_very_long_line_leaves_a_repeat(spark):
    lines = [" ".join(words(200 + k, 6000)) for k in range(5)]
    rows = [(k, line) for k, line in enumerate(lines)] + [(10 + k, f"new {line}") for k, line in enumerate(lines)]
    found = line_dedup.drop_repeated_lines(table(spark, rows)).where("removed > 0").collect()
    assert {r.doc_id for r in found} == {10, 11, 12, 13, 14}


def test_rules(spark):
    phrase = "one two three four five six "
    ledger = quality_rules.rule_ledger(table(spark, [(1, phrase * 2), (2, " ".join(words(5, 60))), (3, "a b")]))
    rows = {r.doc_id: r for r in ledger.withColumn("kept", quality_rules.passes("v1")).collect()}
    assert (rows[1].n_words, rows[1].n_repeat_words, rows[1].kept) == (12, 12, False)
    assert rows[2].kept and not rows[3].kept
    assert {r.rule: r.failing for r in quality_rules.ablation(ledger, "base").collect()} == {"too_few_words": 1, "repeated_passages": 1}


def test_nearest_vectors_reach_nine_tenths_of_the_true_ones(spark):
    vectors = np.random.default_rng(1).normal(size=(400, 16)) + np.repeat(np.random.default_rng(2).normal(size=(20, 16)) * 2, 20, axis=0)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    found = neighbours.search(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 20 == 0, 10).toPandas()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(20), np.arange(0, 400, 20)] = -np.inf
    right = sum(len(set(np.argsort(-s)[:10]) & set(found[found.query_id == 20 * k].vec_id)) for k, s in enumerate(scores))
    assert right >= 0.9 * 200 and found.vec_id.max() < 400


def test_long_vectors_do_not_hide_the_others(spark):
    vectors = np.random.default_rng(3).normal(size=(2000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 100
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, vector array<double>")
    found = neighbours.search(rows, F.col("vec_id") % 20 == 0, 20).toPandas()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    right = sum(len(set(np.argsort(-s)[:20]) & set(found[found.query_id == 20 * k].vec_id)) for k, s in enumerate(scores))
    assert len(found) == 2000 and right >= 0.9 * 2000


@pytest.mark.parametrize("least_hashed", [1, neighbours.LEAST_HASHED])
def test_every_query_gets_all_others_of_a_small_table(spark, monkeypatch, least_hashed):
    monkeypatch.setattr(neighbours, "LEAST_HASHED", least_hashed)
    vectors = np.random.default_rng(4).normal(size=(21, 16))
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, vector array<double>")
    assert neighbours.search(rows, F.lit(True), 20).count() == 21 * 20


def test_mix_comes_near_its_targets(spark):
    plan = mixing.plan_mix(table(spark, [(k, "word " * (1 + k % 7)) for k in range(3000)]))
    for r in plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max(F.expr("taken - 3 * size")).alias("over")).collect():
        assert abs(r.taken - r.target) < 0.02 * r.target and r.over <= 0


def test_classifiers_tell_clear_cases_apart(spark):
    # The insults and the junk are made up for the test.
    texts = [(k, " ".join(words(k, 40)) + (" you zblarg idiotix zblarg" if k % 4 == 0 else "") + (" $$ ## %%" * 20 if k % 5 == 0 else "")) for k in range(600)]
    docs = table(spark, texts)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) toxic", "cast(doc_id % 5 != 0 as int) quality")
    scored = toxicity.train(docs, labels, hold_out=1).score(docs, ["doc_id"]).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored]) > 0.95
    judged = quality_classifier.judge(docs, quality_classifier.train(docs, labels)).collect()
    assert np.mean([r.accepted == (r.doc_id % 5 != 0) for r in judged]) > 0.95


def test_odd_rows(odd):
    n = odd.count()
    assert ngram_join.group_similar(odd).count() == n
    assert line_dedup.drop_repeated_lines(odd).count() == n
    assert quality_rules.rule_ledger(odd).count() == n
    assert mixing.plan_mix(odd).count() == n
    assert secret_scan.scan_secrets(odd).count() == n
    assert personal_data.find_personal_data(odd, personal_data.train(odd)).count() == n


def test_empty_tables(odd):
    none = odd.limit(0)
    for result in (ngram_join.group_similar(none), line_dedup.drop_repeated_lines(none), quality_rules.rule_ledger(none), mixing.plan_mix(none)):
        assert result.count() == 0
    vectors = none.selectExpr("doc_id vec_id", "cast(array() as array<double>) vector")
    assert neighbours.search(vectors, F.lit(True), 5).count() == 0


def test_personal_data_is_learned_from_all_texts(spark):
    """Few of many texts show what a mistake looks like. All addresses and numbers are made up for the test."""
    few = F.when(F.col("id") % 20_000 == 7, F.concat(F.lit("build 999.1.1."), "id")).otherwise(F.concat(F.lit("mail a"), "id", F.lit("@example.org")))
    selector = personal_data.train(spark.range(60_000).select(few.alias("text")))
    assert selector.trees is not None
    stored = spark.range(3).select(F.lit("mail a@example.org or 999.1.1.1").alias("text"))
    assert personal_data.find_personal_data(stored, selector).count() == 3
