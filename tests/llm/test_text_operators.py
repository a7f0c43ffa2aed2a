"""Each operation on small built tables with odd rows, against brute force or a round trip."""

import collections
import contextlib
import io
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from marketlens.llm import (
    bpe, credentials, linking, membership, merkle, neardup, neighbours, packing, passages, quality, repetition,
    sharding, toxicity,
)
from marketlens.llm.kept import Kept

WORDS = "river stone lamp green paper cloud seven walk under bright table winter apple night road song".split()
SCHEMA = "doc_id bigint, text string, source string, kept string, row string"


def prose(seed, n):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + rnd.choice(WORDS) for _ in range(n))


def odd_rows():
    """Nulls, empty and long texts, repeated rows and ids, and columns named like results."""
    rows = [(i, prose(i, 40 + i), f"s{i % 3}") for i in range(30)]
    rows += [(30, None, "s0"), (31, "", None), (None, prose(1, 41), "s1"), (5, prose(5, 45), "s2"), (32, "x", "s1")]
    rows += [(33, prose(99, 20000), "s0"), (34, " \n\t ", "s0"), (35, "日本語。" * 30 + "😀", "s2")]
    return [(*r, "k", "r") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repetition_matches_counting(docs, none):
    got = repetition.repetition_measures(docs).collect()
    assert len(got) == len(odd_rows())
    line = "the same line stands here again and again"
    text = "\n".join([line] * 4 + [prose(3, 60)])
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {i + j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(8)}
    m = repetition.measure(text)
    assert m[:5] == (len(words), sum(map(len, words)), 0, 3, len(inside))
    assert not m[-1] and repetition.measure(prose(4, 200))[-1]
    assert not repetition.measure(None)[-1]
    assert repetition.repetition_measures(none).count() == 0


def test_fingerprints_tell_equality_and_place(docs, none):
    text = "\n\n".join("\n".join(prose(10 * s + p, 12) for p in range(3)) for s in range(2))
    edited = text.replace(prose(11, 12), "another paragraph")
    a, b = merkle.fingerprint(text), merkle.fingerprint(edited)
    assert merkle.changed_paragraphs(a, b) == [(1, 1)]
    assert 0.5 < merkle.likeness(a, b) < 1 and merkle.likeness(a, a) == 1
    assert merkle.fingerprint("a. b") != merkle.fingerprint("a.  b")
    assert merkle.likeness(merkle.fingerprint(None), merkle.fingerprint("")) == 1
    assert merkle.document_fingerprints(docs).count() == len(odd_rows())
    assert merkle.document_fingerprints(none).count() == 0


def test_fingerprints_of_short_texts_share_their_beginning():
    for text in ("ab", "one short line", "word " * 50, "Really? Yes! So be it"):
        half = len(text) - len(text) // 2
        a, b = merkle.fingerprint(text), merkle.fingerprint(text[:half] + "#" * (len(text) // 2))
        assert 0.2 < merkle.likeness(a, b) < 1
    a, b = (merkle.fingerprint(f"{x} Is this the same? It is! 同じ。") for x in ("No.", "Yes, it may be."))
    assert merkle.likeness(a, b) > 0.5


def test_next_rows_follow_falling_ids(spark, none):
    rows = [(i * 7 % 50, str(i * 7 % 50)) for i in range(50)]
    df = spark.createDataFrame(rows, "id bigint, v string").repartition(5)
    got = {r["id"]: r["w"] for r in neighbours.with_next(df, "id", {"w": "v"}).collect()}
    assert got == {i: str((i - 1) % 50) for i in range(50)}
    one = neighbours.with_next(df.where("id = 3"), "id", {"w": "v"}).collect()
    assert [(r["id"], r["w"]) for r in one] == [(3, "3")]
    tied = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "id bigint, v string")
    assert sorted(r["w"] for r in neighbours.with_next(tied, "id", {"w": "v"}).collect()) == ["a", "b", "c"]
    assert neighbours.with_next(none.select("doc_id", "text"), "doc_id", {"w": "text"}).count() == 0


def test_packing_places_each_id_once(docs, none):
    path = vocabulary("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, end_id=2, capacity=256).collect()
    windows = collections.defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == 256 or at & (at - 1) == 0
    with open(path, encoding="utf-8") as f:
        plain = packing.WordTokenizer(f.read())
    plain.tokenizer.encode_special_tokens = True
    long = prose(99, 20000)
    whole = b"".join(r["ids"] for r in sorted((r for r in rows if r["doc_id"] == 33), key=lambda r: r["start"]))
    expected = plain.tokenizer.encode(long, add_special_tokens=False).ids + [2]
    assert np.frombuffer(whole, "<u4").tolist() == expected
    odd = ["Ünï  cödé's 12ab\x1cx", "ΑΣ ΑΣ.  İ", "a\x85b <|endoftext|>", None]
    got = [np.frombuffer(x, "<u4").tolist() for x in plain.encode(odd)]
    assert got == [plain.tokenizer.encode(x or "", add_special_tokens=False).ids for x in odd]
    assert packing.pack_documents(none, path, end_id=2).count() == 0


def test_closest_fill_finds_the_best_sum():
    rnd = random.Random(2)
    for _ in range(200):
        counts = {rnd.randint(1, 40): rnd.randint(1, 3) for _ in range(rnd.randint(1, 6))}
        room = rnd.randint(1, 90)
        sums = {0}
        for length, copies in counts.items():
            sums = {s + length * n for s in sums for n in range(copies + 1)}
        picked = packing.closest_fill(counts, sorted(counts), room)
        assert all(n <= counts[length] for length, n in picked.items())
        assert sum(length * n for length, n in picked.items()) == max(s for s in sums if s <= room)


def test_repeated_passages_are_cut_once(spark, none):
    shared = prose(500, 60)
    rows = [(i, f"{prose(600 + i, 50)} {shared} {prose(700 + i, 50)}" if i < 4 else prose(800 + i, 120)) for i in range(9)]
    df = spark.createDataFrame([(i, t, i, "x") for i, t in [*rows, (20, None), (21, "")]],
                               "doc_id bigint, text string, n bigint, start string")
    spans = passages.repeated_spans(df, "text", "doc_id").collect()
    assert {r["doc_id"]: r["removed"] for r in spans} == {0: False, 1: True, 2: True, 3: True}
    texts = dict(rows)
    assert all(texts[r["doc_id"]][r["start"] : r["end"]] in shared for r in spans)
    left = {r["doc_id"]: r["text"] for r in passages.without_repeats(df, "text", "doc_id", "n").collect()}
    assert left[0] == texts[0] and left[8] == texts[8]
    assert len(left[1]) < len(texts[1]) - 100
    assert passages.repeated_spans(none, "text", "doc_id").count() == 0


def test_repeated_passages_reach_their_true_ends(spark):
    shared, line = prose(501, 55), prose(502, 60)
    changed = " ".join("changed" if i == 7 else w for i, w in enumerate(line.split()))
    texts = {i: f"{prose(610 + i, 50)} one{i} {shared} two{i} {prose(710 + i, 50)}" for i in range(3)}
    texts |= {3: f"{prose(613, 50)}\n{line}\n{prose(713, 50)}", 4: f"{prose(614, 50)}\n{changed}\n{prose(714, 50)}"}
    texts |= {5: "again and " * 100}
    df = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id bigint, text string, n bigint")
    removed = passages.repeated_spans(df, "text", "doc_id").where("removed").collect()
    cut = {r["doc_id"]: texts[r["doc_id"]][r["start"] : r["end"]] for r in removed}
    assert len(removed) == 4 and cut[1] == cut[2] == shared and cut[4] == changed
    left = {r["doc_id"]: r["text"] for r in passages.without_repeats(df, "text", "doc_id", "n").collect()}
    assert left[0] == texts[0] and left[3] == texts[3] and 16 <= len(left[5].split()) < 20


def test_credentials_are_found_and_judged_by_owners(spark, none):
    # Invented keys, made up for this test.
    own, copied = "Zq81" * 6, "EXAMPLE0" * 3
    rows = [(i, f"set api_key = '{copied}' é😀 done", f"owner{i}") for i in range(6)]
    rows += [(10, f"é token: {own} and AKIA{'A7' * 9}", "a"), (11, None, None), (12, "secret=abc", "a")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r["doc_id"]: r for r in credentials.credential_spans(df).collect()}
    assert got[0]["n_assign"] == 1 and got[0]["n_live"] == 0 and got[0]["n_examples"] == 1
    assert got[10]["base_spans"] == "assign:2:33,access:38:60"
    assert got[11]["spans"] == got[12]["spans"] == ""
    masked = {r["doc_id"]: r["text"] for r in credentials.mask_credentials(df).collect()}
    assert masked[10] == "é <secret> and <secret>" and masked[0] == rows[0][1] and masked[11] is None
    assert credentials.credential_spans(none).count() == 0


def test_bpe_equals_merging_by_rank(docs, none):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = bpe.TextEncoder(ranks)
    rnd = random.Random(8)
    parts = ["a", "b", " ", "  ", "\n", "é", "日本", "😀", "'s", "12", "$$", "\t", "thing", "The", "привет", "\0"]
    for _ in range(2000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 25)))
        assert encoder.encode(text).tolist() == plain.encode_ordinary(text)
    back = bpe.decode_documents(bpe.encode_documents(docs, path), path).collect()
    assert sorted(r["text"] for r in back) == sorted(r[1] or "" for r in odd_rows())
    both = bpe.encode_documents(docs, path, decoded="again").collect()
    assert all(plain.encode_ordinary(r["again"]) == r["ids"] for r in both)
    assert sorted(r["again"] for r in both) == sorted(r["text"] for r in back)
    assert bpe.encode_documents(none, path).count() == 0


def test_shards_are_equal_and_mixed(spark, docs, none):
    rows = [(i, "big" if i % 3 else f"small{i % 5}") for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string").repartition(4)
    got = sharding.assign_shards(df, 7).collect()
    sizes = collections.Counter(r["shard"] for r in got)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in got if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    big = collections.Counter(r["shard"] for r in got if r["source"] == "big")
    assert max(big.values()) - min(big.values()) <= 4
    again = sharding.assign_shards(df.repartition(2), 7).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))
    assert sharding.assign_shards(docs, 5).count() == len(odd_rows())
    assert sharding.assign_shards(none, 5).count() == 0


def test_bag_minhash_estimates_weighted_overlap():
    rnd = random.Random(3)
    errors = []
    for _ in range(30):
        base = [rnd.getrandbits(63) for _ in range(60)]
        a, b = base + base[:20], base[10:] + base[10:15] * 4
        x, y = collections.Counter(a), collections.Counter(b)
        exact = sum((x & y).values()) / sum((x | y).values())
        agree = neardup.bag_minhash(np.array(a, np.uint64), 1000) == neardup.bag_minhash(np.array(b, np.uint64), 1000)
        errors.append(agree.mean() - exact)
    assert abs(np.mean(errors)) < 0.01


def test_near_copies_share_a_class(spark, docs, none):
    rows = []
    for g in range(6):
        words = prose(900 + g, 120).split()
        for c in range(4):
            copy = list(words)
            if c:
                copy[20 * c] = f"edit{c}"
            rows.append((10 * g + c, " ".join(copy)))
    df = spark.createDataFrame([*rows, (100, None), (101, ""), (102, "short text")], "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in neardup.near_duplicate_classes(df).collect()}
    assert all(got[d]["class_id"] == d // 10 * 10 and got[d]["class_size"] == 4 for d, _ in rows)
    assert sum(r["is_first"] for r in got.values()) == 8
    assert got[100]["class_id"] == got[101]["class_id"] == 100 and got[102]["class_size"] == 1
    assert neardup.near_duplicate_classes(docs).count() == len(odd_rows())
    assert neardup.near_duplicate_classes(none).count() == 0


def test_similar_pairs_inside_a_family_are_linked(spark):
    # All sets share 70 elements; neighbours 2k and 2k + 1 share 25 more, so only they are 0.8 alike.
    sets = {
        i: np.sort(np.array([*range(70), *range(1000 * (i // 2 + 1), 1000 * (i // 2 + 1) + 25), 10**6 + i], np.uint64))
        for i in range(40)
    }
    items = spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in sets.items()], "unit bigint, items binary")
    keys = spark.createDataFrame([(7, i) for i in sets], "bucket bigint, unit bigint")
    links = linking.verified_links(linking.shared_buckets(keys), lambda units: items.join(units, "unit"), 0.8)
    assert {tuple(sorted(r)) for r in links.collect()} == {(i, i + 1) for i in range(0, 40, 2)}


def test_near_duplicates_read_each_text_once_a_step(spark, monkeypatch):
    steps = {}

    class Explained(Kept):
        def __init__(self, df, name="step"):
            with contextlib.redirect_stdout(io.StringIO()) as plan:
                df.explain()
            steps[name] = len(re.findall("EvalPython|MapInArrow", plan.getvalue()))
            super().__init__(df, name)

    monkeypatch.setattr(neardup, "Kept", Explained)
    monkeypatch.setattr(linking, "Kept", Explained)
    docs = spark.createDataFrame([(i, prose(i // 2, 60) + " end" * (i % 2)) for i in range(8)], "doc_id bigint, text string")
    sizes = [r["class_size"] for r in neardup.near_duplicate_classes(docs).collect()]
    assert sizes == [2] * 8
    assert steps["signatures"] == steps["items"] == steps["leading"] == 1


def test_toxicity_compares_with_all_words_of_the_examples(spark):
    rows = [(i, f"{prose(i, 30)} rare{i}", i % 2) for i in range(20)] + [(20, f"{prose(3, 30)} rare3", 0)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, mark int")
    scores = toxicity.toxicity_scores(df.drop("mark"), df.select("doc_id", "mark"), "mark", F.col("doc_id") < 20)
    nearest = {r["doc_id"]: r["evidence"][0] for r in scores.collect()}
    assert nearest[20]["id"] == 3 and nearest[20]["cosine"] == pytest.approx(1, abs=1e-5)


def test_nearest_examples_equal_a_full_comparison():
    rnd = np.random.default_rng(7)
    draw = lambda: np.unique((rnd.random(30) ** 3 * 400).astype(int), return_counts=True)
    examples = [(*draw(), int(rnd.random() < 0.3), i) for i in range(1500)]
    index = toxicity.ExampleIndex(examples, rnd.random(400) + 0.5)
    vectors = np.zeros((1500, 400))
    for numbers, times, _, i in examples:
        vectors[i, numbers] = index.weights(numbers, times)
    for _ in range(50):
        numbers, times = draw()
        cosines = vectors[:, numbers] @ index.weights(numbers, times)
        best, near = index.nearest(numbers, times)
        assert near == pytest.approx(np.sort(cosines)[::-1][:15], abs=1e-5)
        assert cosines[index.ids[best]] == pytest.approx(near, abs=1e-5)


@pytest.mark.parametrize("score", [quality.quality_scores, toxicity.toxicity_scores])
def test_scores_separate_held_out_rows(spark, docs, none, score):
    # "gruxle" stands for any term that marks one class; made up for this test.
    rows = [(i, prose(i, 60) + (" GRUXLE!! gruxle!! gruxle!!" * 10 if i % 2 else ""), i % 2) for i in range(160)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, mark int")
    labels = df.select("doc_id", "mark")
    got = {r["doc_id"]: r["score"] for r in score(df.drop("mark"), labels, "mark", F.col("doc_id") < 100).collect()}
    right = sum((got[i] > 0.5) == bool(i % 2) for i in range(100, 160))
    assert right >= 54
    some = score(docs, labels, "mark", F.col("doc_id") < 100).collect()
    assert len(some) == len(odd_rows()) and all(0 <= r["score"] <= 1 for r in some)
    assert score(none, labels, "mark", F.lit(True)).count() == 0
    assert score(docs, labels.limit(0), "mark", F.lit(True)).count() == len(odd_rows())


def test_key_filter_passes_few_other_keys(spark):
    rnd = np.random.default_rng(8)
    keys, others = (rnd.integers(-(2**63), 2**63 - 1, 40_000) for _ in range(2))
    table = spark.createDataFrame(pd.DataFrame({"key": keys}))
    bits = membership.key_filter(table, "key")
    assert membership.passes(bits, keys).all()
    assert membership.passes(bits, others).mean() < 0.025
    found = spark.createDataFrame(pd.DataFrame({"key": others})).where(membership.may_be_among(table, "key", F.col("key"))).count()
    assert found == membership.passes(bits, others).sum()
    assert not membership.passes(membership.key_filter(table.limit(0), "key"), others).any()


def test_kept_tables_leave_no_shuffle_files(spark):
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    option = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, shuffles = spark.conf.get(option), tracker.shuffleStatuses().size()
    table = Kept(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert table.rows.count() == 7 and spark.conf.get(option) == before
    table.remove()
    assert tracker.shuffleStatuses().size() <= shuffles + 1
