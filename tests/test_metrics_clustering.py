import pytest
from table_checks import assert_same, write_tables
from pyspark.sql import functions as F

from marketlens.operators import clustering, metrics, supervised
from marketlens.operators.relational import index_rows, ordered_prefix
from marketlens.plans import weather


def brute_kmeans_1d(values, rounds=20):
    c = [min(values), (min(values) + max(values)) / 2, max(values)]
    for _ in range(rounds):
        groups = {0: [], 1: [], 2: []}
        for v in values:
            d = [abs(v - x) for x in c]
            groups[d.index(min(d))].append(v)
        c = [sum(g) / len(g) if g else c[i] for i, g in groups.items()]
    return max(max(c), 0.0)


def test_hot_threshold_examples(spark):
    rows = [("s1", float(v)) for v in (1, 2, 50, 52, 100, 110)] + [("s2", 4.0)] + [("s3", 3.0), ("s3", 3.0)]
    df = spark.createDataFrame(rows, "shop string, sold double")
    got = {r["shop"]: (r["points"], r["threshold"]) for r in clustering.hot_thresholds(df, "shop", "sold").collect()}
    assert got["s1"] == (6, 105.0)
    assert got["s2"] == (1, 4.0)
    assert got["s3"] == (2, 3.0)


def test_hot_thresholds_equal_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = [(f"g{g}", float(int(rnd.paretovariate(1.2)))) for g in range(6) for _ in range(rnd.randint(1, 40))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["threshold"] for r in clustering.hot_thresholds(df, "g", "v").collect()}
    for g in {r[0] for r in rows}:
        assert got[g] == pytest.approx(brute_kmeans_1d([v for gg, v in rows if gg == g]), rel=1e-12)


def test_spearman_example_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (2.0, 3.0), (5.0, 1.0), (4.0, 9.0)], "x double, y double")
    assert metrics.spearman(df, "x", "y").first()["spearman"] == pytest.approx(-0.131579, abs=1e-6)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    row = metrics.correlations(const, "x", "y").first()
    assert row["pearson"] is None and row["spearman"] is None
    one = metrics.correlations(spark.createDataFrame([(1.0, 2.0)], "x double, y double"), "x", "y").first()
    assert one["n"] == 1 and one["pearson"] is None


def test_auc_example_and_brute_force(spark):
    df = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "score double, label int")
    assert metrics.area_under_roc(df) == pytest.approx(0.875)
    import random

    rnd = random.Random(5)
    rows = [(float(rnd.randint(0, 30)), rnd.randint(0, 1)) for _ in range(400)]
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    got = metrics.area_under_roc(spark.createDataFrame(rows, "score double, label int"))
    assert got == pytest.approx(want)


def test_ordered_prefix_over_many_buckets(spark):
    df = spark.range(5000).select((F.col("id") * 7 % 5000).alias("k"), F.lit(2).alias("w"))
    got = ordered_prefix(df, ["k"], "w", "before", buckets=9).orderBy("k").collect()
    assert [r["before"] for r in got] == [2 * i for i in range(5000)]
    idx = index_rows(df.select("k"), "k").orderBy("k").collect()
    assert [r["doc_index"] for r in idx] == list(range(5000))
    many = ordered_prefix(df.withColumn("k", F.col("k") % 700), ["k"], "w", "before", buckets=200).collect()
    want = {k: 2 * sum(1 for j in range(5000) if (j * 7 % 5000) % 700 < k) for k in range(700)}
    assert all(r["before"] - 2 * 0 >= want[r["k"]] for r in many)
    per_key = {}
    for r in many:
        per_key.setdefault(r["k"], []).append(r["before"])
    for k, vals in per_key.items():
        assert sorted(vals) == [want[k] + 2 * i for i in range(len(vals))]


def test_weather_correlations_match_sql(spark, sf, odd):
    assert_same(weather.weather_correlations(spark, sf), sf, weather.WEATHER_CORRELATIONS_SQL)
    assert_same(weather.weather_correlations(spark, odd), odd, weather.WEATHER_CORRELATIONS_SQL)


def test_weather_kmeans_laws(spark, sf):
    report = weather.weather_kmeans_report(spark, sf)
    labelled = weather.weather_kmeans(spark, sf)
    pts = {r["obs_id"]: r["features"] for r in weather.weather_points(spark, sf).collect()}
    rows = labelled.collect()
    assert len(rows) == len(pts) and {r["cluster"] for r in rows} <= {0, 1, 2}
    centres = report["centres"]
    total = 0.0
    members = {0: [], 1: [], 2: []}
    for r in rows:
        d = [sum((a - b) ** 2 for a, b in zip(pts[r["obs_id"]], c)) for c in centres]
        assert r["cluster"] == d.index(min(d))
        assert r["distance2"] == pytest.approx(d[r["cluster"]])
        total += r["distance2"]
        members[r["cluster"]].append(pts[r["obs_id"]])
    assert report["cost"] == pytest.approx(total)
    if report["rounds"] < 20:
        for i, ms in members.items():
            mean = [sum(x) / len(ms) for x in zip(*ms)]
            assert mean == pytest.approx(centres[i], rel=1e-6)


def test_kmeans_roundtrip_labels_identically(spark, sf, tmp_path):
    rows = weather.kmeans_model_roundtrip(spark, sf, str(tmp_path / "km")).collect()
    assert rows and all(r["cluster"] == r["cluster_reloaded"] for r in rows)
    from pyspark.ml.clustering import KMeansModel

    model, _ = weather.fit_weather_kmeans(spark, sf)
    loaded = KMeansModel.load(str(tmp_path / "km"))
    assert [list(c) for c in loaded.clusterCenters()] == [list(c) for c in model.clusterCenters()]


def test_planted_blobs_are_recovered(spark):
    import random

    rnd = random.Random(1)
    centres = [(0.0, 0.0, 0.0), (50.0, 50.0, 0.0), (0.0, 50.0, 90.0)]
    rows = [(i, [c[k] + rnd.gauss(0, 1) for k in range(3)]) for i in range(300) for c in [centres[i % 3]]]
    df = spark.createDataFrame(rows, "id long, features array<double>")
    model = clustering.kmeans_fit(df, k=3, seed=3)
    found = sorted(tuple(round(x) for x in c) for c in model.clusterCenters())
    assert found == sorted(tuple(round(x) for x in c) for c in centres)


def test_weather_forests_and_trees(spark, sf):
    err = weather.weather_forest_classifier(spark, sf).first()
    minority = min(spark.read.parquet(f"{sf}/weather_obs.parquet").where("rain_next_day IS NOT NULL")
                   .groupBy("rain_next_day").count().collect(), key=lambda r: r["count"])
    total = spark.read.parquet(f"{sf}/weather_obs.parquet").where("rain_next_day IS NOT NULL").count()
    assert err["error_rate"] < minority["count"] / total
    reg = weather.weather_forest_regressor(spark, sf).first()
    assert reg["test_rows"] == err["test_rows"] and 0 <= reg["mse"] <= 1
    model, test = weather.fit_rain_classifier(spark, sf)
    from marketlens.operators.supervised import describe_trees

    nodes = describe_trees(spark, model).collect()
    assert {n["tree"] for n in nodes} == {0, 1, 2}
    for t in range(3):
        tree = {n["node_id"]: n for n in nodes if n["tree"] == t}
        assert sum(1 for n in tree.values() if n["depth"] == 0) == 1
        assert max(n["depth"] for n in tree.values()) <= 5
        for n in tree.values():
            if not n["is_leaf"]:
                assert tree[n["left_child"]]["depth"] == tree[n["right_child"]]["depth"] == n["depth"] + 1
        root = next(n for n in tree.values() if n["depth"] == 0)
        tree_model = model.trees[t]
        preds = tree_model.transform(test.limit(50)).select("features", "prediction").collect()
        for p in preds:
            n = root
            while not n["is_leaf"]:
                n = tree[n["left_child"] if p["features"][n["feature"]] <= n["threshold"] else n["right_child"]]
            assert float(n["prediction"] > 0.5) == p["prediction"]


def test_libsvm_style_examples_fill_missing_with_zero(spark, tmp_path):
    import datetime as dt

    rows = [(1, "WS001", dt.datetime(2015, 1, 1), None, 50.0, 1000.0, 0.0, None, 1),
            (2, "WS001", dt.datetime(2015, 1, 1), 1.0, 50.0, 1000.0, 2.0, 0.5, None)]
    schema = ("obs_id bigint, station_id string, obs_time timestamp_ntz, temp_c double, humidity double, "
              "pressure_hpa double, wind_ms double, precip_mm double, rain_next_day int")
    root = write_tables(spark, str(tmp_path), weather_obs=(rows, schema))
    ex = weather.rain_examples(spark, root).collect()
    assert [(r["label"], r["features"]) for r in ex] == [(1.0, [0.0, 50.0, 1000.0, 0.0, 0.0])]


def test_grouped_kmeans_follows_plain_rounds(spark):
    import random

    rnd = random.Random(11)
    rows = [(f"g{g}", float(int(rnd.paretovariate(1.1)))) for g in range(5) for _ in range(rnd.randint(1, 60))]

    def plain(values):
        centres = [min(values), (min(values) + max(values)) / 2, max(values)]
        for _ in range(20):
            parts = [[], [], []]
            for v in values:
                parts[min(range(3), key=lambda i: (abs(v - centres[i]), i))].append(v)
            centres = [sum(p) / len(p) if p else c for p, c in zip(parts, centres)]
        return centres

    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in clustering.grouped_kmeans_1d(df, "g", "v").collect()}
    for g in {g for g, _ in rows}:
        values = [v for k, v in rows if k == g]
        assert got[g]["points"] == len(values)
        assert list(got[g])[2:] == pytest.approx(plain(values))
    one = clustering.grouped_kmeans_1d(df, None, "v").first()
    assert one["points"] == len(rows)
    assert list(one)[1:] == pytest.approx(plain([v for _, v in rows]))
    assert clustering.grouped_kmeans_1d(df.limit(0), None, "v").count() == 0


@pytest.mark.parametrize("kind", ["classifier", "regressor"])
def test_node_table_reproduces_the_forest(spark, sf, kind):
    fit = weather.fit_rain_classifier if kind == "classifier" else weather.fit_rain_regressor
    model, test = fit(spark, sf)
    trees = {}
    for n in supervised.describe_trees(spark, model).collect():
        trees.setdefault(n["tree"], {})[n["node_id"]] = n

    def walk(nodes, x):
        at = nodes[0]
        while not at["is_leaf"]:
            at = nodes[at["left_child"] if x[at["feature"]] <= at["threshold"] else at["right_child"]]
        return at["prediction"]

    for r in model.transform(test).select("features", "prediction").collect():
        mean = sum(walk(t, r["features"]) for t in trees.values()) / len(trees)
        assert (float(mean > 0.5) if kind == "classifier" else pytest.approx(mean)) == r["prediction"]
