import math
from collections import Counter

import pytest
import regex
from table_checks import assert_same, write_tables
from pyspark.sql import functions as F

from marketlens.functions.text import java_split, segment, segmentation_pattern, term_index
from marketlens.operators import text as txt
from marketlens.plans import hotitems, reviews

HAN = regex.compile(r"\p{Han}")
ASCII = regex.compile(r"[A-Za-z0-9]")


def brute_tokens(text, lexicon, maxlen=4):
    """Forward longest match, written out character by character."""
    if text is None:
        return []
    out, i = [], 0
    while i < len(text):
        ch = text[i]
        if HAN.match(ch):
            for n in range(maxlen, 0, -1):
                cand = text[i:i + n]
                if len(cand) == n and all(HAN.match(c) for c in cand) and (n == 1 or cand in lexicon):
                    out.append(cand)
                    i += n
                    break
        elif ASCII.match(ch):
            j = i
            while j < len(text) and ASCII.match(text[j]):
                j += 1
            out.append(text[i:j])
            i = j
        else:
            i += 1
    return out


def java_split_py(s, sep):
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("line", ["", " ", "   ", " a  b  ", "a", "a b", "  a", "a\tb c ", "，a b，"])
def test_java_split(spark, line):
    got = spark.createDataFrame([(line,)], "s string").select(java_split("s", " ").alias("t")).first()["t"]
    assert got == java_split_py(line, " ")


def test_word_count_example(spark, tmp_path):
    # Made-up review texts with odd spacing, an empty text, a null and a trailing newline.
    rows = [(1, 1, 1, 5, " a  b  ", None), (2, 1, 1, 5, "", None), (3, 1, 1, 5, None, None), (4, 1, 1, 5, "a\n", None)]
    root = write_tables(spark, str(tmp_path), reviews=(rows, "review_id bigint, item_id bigint, member_id bigint, stars int, text string, created_at timestamp_ntz"))
    got = {r["token"]: r["count"] for r in reviews.word_count(spark, root, str(tmp_path / "wc")).collect()}
    assert got == {"": 4, "a": 2, "b": 1}
    assert_same(txt.word_count(spark.read.parquet(f"{root}/reviews.parquet")), root, reviews.WORD_COUNT_SQL)


def test_word_count_matches_sql(spark, sf, odd):
    assert_same(reviews.word_count(spark, sf), sf, reviews.WORD_COUNT_SQL)
    assert_same(reviews.word_count(spark, odd), odd, reviews.WORD_COUNT_SQL)


def test_segmentation_pattern_longest_match(spark):
    pat = segmentation_pattern(["优白", "优白色", "冻", "白色", "ab"])
    df = spark.createDataFrame([("优白色x冻冻AB1 优白，白色的2份",), (None,), ("",)], "t string")
    got = [r[0] for r in df.select(segment("t", pat)).collect()]
    assert got == [["优白色", "x", "冻", "冻", "AB1", "优白", "白色", "的", "2", "份"], [], []]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_tokenize_reviews_equals_brute_force(spark, sf, odd, which):
    root = sf if which == "sf" else odd
    lex = {r["term"] for r in spark.read.parquet(f"{root}/lexicon.parquet").collect()}
    maxlen = max(len(t) for t in lex)
    texts = {r["review_id"]: r["text"] for r in spark.read.parquet(f"{root}/reviews.parquet").collect()}
    got = {r["review_id"]: r["tokens"] for r in reviews.tokenize_reviews(spark, root).collect()}
    assert got.keys() == texts.keys()
    for rid, text in texts.items():
        assert got[rid] == brute_tokens(text, lex, maxlen), rid


def test_nouns_and_term_statistics_equal_brute_force(spark, sf):
    lex = {r["term"]: r["pos"] for r in spark.read.parquet(f"{sf}/lexicon.parquet").collect()}
    toks = {r["review_id"]: r["tokens"] for r in reviews.tokenize_reviews(spark, sf).collect()}
    nouns = {r["review_id"]: r["nouns"] for r in reviews.noun_terms(spark, sf).collect()}
    for rid, t in toks.items():
        assert nouns[rid] == [x for x in t if lex.get(x) == "n"]
    tf = {(r[0], r[1]): r[2] for r in reviews.term_frequencies(spark, sf).collect()}
    want_tf = {(rid, t): c for rid, ts in toks.items() for t, c in Counter(ts).items()}
    assert tf == want_tf
    n = len(toks)
    df = Counter(t for ts in toks.values() for t in set(ts))
    idf = {r["term"]: (r["df"], r["idf"]) for r in reviews.idf_fit(spark, sf).collect()}
    assert idf.keys() == df.keys()
    for t, d in df.items():
        assert idf[t][0] == d and idf[t][1] == pytest.approx(math.log((n + 1) / (d + 1)))
    weights = {(r[0], r[1]): r[2] for r in reviews.tfidf(spark, sf, None).collect()}
    assert weights.keys() == want_tf.keys()
    pairs = {(r[0], round(r[1], 9)) for r in reviews.term_weights(spark, sf).collect()}
    want_pairs = {(t, round(c * idf[t][1], 9)) for (_, t), c in want_tf.items() if c * idf[t][1] != 0}
    assert pairs == want_pairs


def test_idf_example_and_min_doc_freq(spark):
    docs = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "a"]), (3, ["a"])], "d int, tokens array<string>")
    tf = txt.term_frequencies(docs, "d")
    got = {r["term"]: r["idf"] for r in txt.idf_fit(tf, 3).collect()}
    assert got["a"] == 0.0 and got["b"] == pytest.approx(math.log(2))
    assert {r["term"]: r["idf"] for r in txt.idf_fit(tf, 3, min_doc_freq=2).collect()}["b"] == 0.0
    pairs = [(r[0], r[1]) for r in txt.term_weights(txt.tfidf(tf, txt.idf_fit(tf, 3), "d")).collect()]
    assert pairs == [("b", pytest.approx(math.log(2)))]


def test_item_corpus_weights_example(spark):
    occ = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 2), (3, 3)], "o int, item int")
    got = {r["item"]: r["weight"] for r in txt.item_corpus_weights(occ, "o", "item", 3).collect()}
    assert got[1] == pytest.approx(2 * math.log(2))
    assert got[2] == pytest.approx(2 * math.log(4 / 3))
    assert got[3] == pytest.approx(math.log(2))


def test_hash_vocabulary_is_stable_and_counts_collisions(spark, sf):
    vocab = reviews.hash_vocabulary(spark, sf, num_features=64).collect()
    by_index = Counter(r["term_index"] for r in vocab)
    for r in vocab:
        assert 0 <= r["term_index"] < 64
        assert r["collisions"] == by_index[r["term_index"]] - 1
    again = {r["term"]: r["term_index"] for r in reviews.hash_vocabulary(spark, sf, num_features=64).collect()}
    assert again == {r["term"]: r["term_index"] for r in vocab}
    full = reviews.hash_vocabulary(spark, sf)
    one = full.first()
    from table_checks import duck_rows

    sql = f"SELECT ('0x' || substr(md5('{one['term']}'), 1, 8))::BIGINT % {1 << 20}"
    assert duck_rows(sf, sql)[0][0] == one["term_index"]
    assert spark.createDataFrame([(one["term"],)], "t string").select(term_index("t")).first()[0] == one["term_index"]


def test_index_and_split_are_stable(spark, sf):
    idx = reviews.index_reviews(spark, sf).orderBy("review_id").collect()
    assert [r["doc_index"] for r in idx] == list(range(len(idx)))
    a = {r[0]: r[1] for r in reviews.split_train_test(spark, sf).collect()}
    reviews_df = spark.read.parquet(f"{sf}/reviews.parquet").repartition(7)
    from marketlens.operators.relational import split_by_key

    b = {r[0]: r[1] for r in split_by_key(reviews_df.select("review_id"), ["review_id"], (0.7, 0.3), 111).collect()}
    assert a == b
    assert set(a.values()) == {"train", "test"}


def test_train_share_on_large_key_set(spark):
    from marketlens.operators.relational import split_by_key

    ids = spark.range(20000).withColumnRenamed("id", "review_id")
    share = split_by_key(ids, ["review_id"], (0.7, 0.3), 111).where("split = 'train'").count() / 20000
    assert 0.69 <= share <= 0.71


def test_hot_keyword_schemes_follow_their_inputs(spark, sf):
    lex = {r["term"] for r in spark.read.parquet(f"{sf}/lexicon.parquet").collect()}
    hot = hotitems.hot_items(spark, sf).collect()
    docs = [brute_tokens(r["item_name"], lex) for r in hot]
    n = len(docs)
    df = Counter(t for d in docs for t in set(d))
    want = {(t, round(c * math.log((n + 1) / (df[t] + 1)), 9)) for d in docs for t, c in Counter(d).items()}
    want = {p for p in want if p[1] != 0}
    got = {(r[0], round(r[1], 9)) for r in hotitems.hot_item_keywords(spark, sf, None).collect()}
    assert got == want
    assert hotitems.hot_terms(spark, sf).count() >= 1
    dk = hotitems.denoised_hot_keywords(spark, sf).collect()
    assert all(r["occurrences"] >= r["items"] >= 1 for r in dk)


def test_merchant_terms_count_each_review_once(spark, odd, sf):
    for root in (odd, sf):
        stars = {r["review_id"]: r for r in spark.read.parquet(f"{root}/reviews.parquet").collect() if r["stars"] is not None}
        merchants = {r["item_id"]: r["merchant_id"] for r in spark.read.parquet(f"{root}/goods.parquet").collect()}
        want = {}
        for r in reviews.tokenize_reviews(spark, root).collect():
            rated = stars.get(r["review_id"])
            if rated and rated["item_id"] in merchants:
                for term in set(r["tokens"] or []):
                    want.setdefault((merchants[rated["item_id"]], term), []).append(rated["stars"])
        got = {(r["merchant_id"], r["term"]): (r["reviews"], r["mean_stars"]) for r in reviews.merchant_review_terms(spark, root).collect()}
        assert got == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in want.items()}
