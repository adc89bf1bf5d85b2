"""Tests for the error bounds and reproducibility of sketches, samples and trained models."""

import bisect
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from placemill.operators import sampling, sketches
from placemill.plans import estimates
from placemill.sources.tables import read_table, table_path
from tests import gazetteers
from tests.helpers import rows


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_cities_by_id(spark, folder):
    return {city.row_id: city for city in read_table(spark, folder, "cities").collect()}


def folded(text):
    return (text or "").upper()


def populated(city):
    return (city.population or 0) >= 1


def located(city):
    has_coordinates = None not in (city.latitude, city.longitude)
    return has_coordinates and abs(city.latitude) <= 90 and abs(city.longitude) <= 180


def group_by_country_and_world(cities, column):
    groups = defaultdict(list)
    for city in cities:
        for group in (("country", folded(city.country)), ("world", None)):
            groups[group].append(city[column])
    return groups


def test_percentiles_are_input_values_within_rank_error(spark, folder):
    cities = filter(populated, read_cities_by_id(spark, folder).values())
    groups = group_by_country_and_world(cities, "population")
    for level, country, n, *actual in rows(
        estimates.approx_population_percentiles(spark, folder)
    ):
        values = sorted(groups.pop((level, country)))
        assert n == len(values)
        for percent, value in zip((50, 90, 99), actual, strict=True):
            min_rank = bisect.bisect_left(values, value) + 1
            max_rank = bisect.bisect(values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - 0.001 * n - 1
                <= percent * n / 100
                <= max_rank + 0.001 * n + 1
            )
    assert not groups


def test_distinct_name_counts_are_within_five_percent(spark, folder):
    named_cities = [
        city for city in read_cities_by_id(spark, folder).values() if city.city
    ]
    groups = group_by_country_and_world(named_cities, "city")
    for level, country, n_rows, n_names in estimates.approx_distinct_names(
        spark, folder
    ).collect():
        names = groups.pop((level, country))
        assert n_rows == len(names)
        assert n_names == pytest.approx(len(set(names)), rel=0.05, abs=3)
    assert not groups


def test_finds_all_frequent_names(spark, folder):
    counts = Counter(
        city.city for city in read_cities_by_id(spark, folder).values() if city.city
    )
    actual = dict(estimates.approx_frequent_names(spark, folder).collect())
    total = counts.total()
    assert {name for name, n in counts.items() if n >= 0.005 * total} <= set(actual)
    for name, estimate in actual.items():
        assert counts[name] >= 0.004 * total
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_sketch_error_bounds_hold_far_beyond_capacity(spark):
    n = 1_000_000
    name_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END"
    df = spark.range(0, n, 1, 12).selectExpr(
        "'a' AS key", "id", f"string({name_expr}) AS name"
    )
    for row in sketches.approx_percentiles(df, "id", "key", [50, 99]).collect():
        assert (row.p50, row.p99) == pytest.approx((0.5 * n, 0.99 * n), abs=0.001 * n)
    for row in sketches.approx_distinct(df, "id", "key").collect():
        assert row.n_distinct == pytest.approx(n, rel=0.05)
    frequent = dict(sketches.approx_frequent(df, "name", 0.005, 0.001).collect())
    assert frequent == {"-1": pytest.approx(n / 200, abs=0.001 * n)}


def test_sample_represents_every_size_class(spark, folder):
    strata = defaultdict(list)
    sampled = defaultdict(list)
    for city in filter(populated, read_cities_by_id(spark, folder).values()):
        strata[len(str(city.population)) - 1].append(city.row_id)
    for row in estimates.sample_by_size_class(spark, folder).collect():
        sampled[row.decade].append(row.row_id)
        assert row.weight == max(len(strata[row.decade]) / 100, 1)
    for decade, members in strata.items():
        assert len(sampled[decade]) == min(100, len(members))
        assert len(sampled[decade]) == len(set(sampled[decade]) & set(members))
        if len(members) >= 1000:
            assert 25 <= sum(np.less(sampled[decade], np.median(members))) <= 75


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def draw_samples(num_partitions, seed):
        strata_df = spark.range(0, 3000, 1, num_partitions).selectExpr(
            "id", "nullif(id % 3, 0) AS s"
        )
        splits_df = spark.range(0, 3, 1, num_partitions).toDF("split_id")
        sample_df = sampling.stratified_sample(strata_df, "s", "id", 10, seed)
        return rows(sample_df), rows(sampling.random_points(splits_df, 20, seed))

    baseline = draw_samples(1, seed=1)
    reseeded = draw_samples(1, seed=2)
    assert [len(sampled) for sampled in baseline] == [30, 60]
    assert draw_samples(7, seed=1) == baseline
    assert baseline[0] != reseeded[0] and baseline[1] != reseeded[1]


def test_random_points_are_uniform_over_unit_square(spark, awkward):
    points = estimates.random_points(spark, awkward).toPandas()
    assert sorted(zip(points.split_id, points.seq)) == [
        (split, seq) for split in range(3) for seq in range(1, 5001)
    ]
    assert not points.duplicated(["x", "y"]).any()
    cell_counts = Counter(zip(points.x * 4 // 1, points.y * 4 // 1))
    assert set(cell_counts) == {(x, y) for x in range(4) for y in range(4)}
    assert all(
        abs(n - 15_000 / 16) < 6 * math.sqrt(15_000 / 16) for n in cell_counts.values()
    )


def test_random_points_seq_is_contiguous_across_chunks(spark):
    points = sampling.random_points(spark.range(1).toDF("split_id"), 140_000)
    summary = points.agg(count("*"), count_distinct("seq"), F.min("seq"), F.max("seq"))
    assert summary.first() == (140_000, 140_000, 1, 140_000)


def test_segments_explain_at_least_half_of_variance(spark, folder):
    cities = [
        city
        for city in read_cities_by_id(spark, folder).values()
        if populated(city) and located(city)
    ]
    actual = rows(estimates.learn_city_segments(spark, folder))
    assert actual == rows(estimates.learn_city_segments(spark, folder))
    ids, segments = map(np.array, zip(*actual))
    assert list(ids) == sorted(city.row_id for city in cities)
    raw = np.array(
        [(math.log10(c.population), c.latitude, c.longitude) for c in sorted(cities)]
    )
    features = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(ids)), segments].sum()
        <= 0.5 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.9


def test_extreme_outliers_form_separate_segments(spark, tmp_path):
    latitudes = [0.0] * 19_899 + [6.3] * 100 + [85.0]
    cities = [
        (i, "aa", "x", "X", "01", 70, latitude, 0.0)
        for i, latitude in enumerate(latitudes)
    ]
    segments = estimates.learn_city_segments(
        spark, gazetteers.write(tmp_path, {"cities": cities})
    )
    assert sorted(n for _, n in rows(segments.groupBy("segment").count())) == [
        1,
        100,
        19_899,
    ]


def test_identical_cities_form_one_segment(spark, tmp_path):
    cities = [(i, "aa", "x", "X", "01", 70, 0.1, 0.3) for i in range(9)]
    segments = estimates.learn_city_segments(
        spark, gazetteers.write(tmp_path, {"cities": cities})
    )
    assert rows(segments) == [(i, 0) for i in range(9)]


def test_imputed_populations_beat_mean_baseline_on_held_out_rows(spark, sample):
    cities = read_cities_by_id(spark, sample)
    train_labels = [
        c.population for c in cities.values() if populated(c) and c.row_id % 5
    ]
    held_out = estimates.impute_population(spark, sample).where("held_out").collect()
    y_true = np.log10([cities[row.row_id].population for row in held_out])
    error = np.linalg.norm(y_true - np.log10([row.estimate for row in held_out]))
    assert len(held_out) >= 1000
    assert error <= 0.95 * np.linalg.norm(y_true - np.log10(train_labels).mean())


def test_every_non_training_row_gets_valid_estimate(spark, awkward):
    actual = rows(estimates.impute_population(spark, awkward))
    label_flags = sorted(
        (i, populated(city)) for i, city in read_cities_by_id(spark, awkward).items()
    )
    assert [row[:2] for row in actual] == [
        (i, labelled) for i, labelled in label_flags if not (labelled and i % 5)
    ]
    assert all(1 <= estimate < math.inf for _, _, estimate in actual)


def test_predicted_codes_belong_to_country_and_beat_majority_baseline(spark, folder):
    regions = pq.read_table(table_path(folder, "regions")).to_pydict()
    region_keys = set(
        zip(map(folded, regions["country"]), map(folded, regions["region_code"]))
    )
    cities = filter(located, read_cities_by_id(spark, folder).values())
    keys = {
        city.row_id: (folded(city.country), folded(city.region_code)) for city in cities
    }
    labelled_ids = {i for i, key in keys.items() if all(key) and key in region_keys}
    train_ids = {i for i in labelled_ids if i % 5}
    code_counts = defaultdict(Counter)
    for country, code in map(keys.get, train_ids):
        code_counts[country][code] += 1

    actual = rows(estimates.predict_region_code(spark, folder))
    expected_ids = sorted(
        i
        for i, (country, _) in keys.items()
        if i not in train_ids and country in code_counts
    )
    assert [row[:2] for row in actual] == [(i, i in labelled_ids) for i in expected_ids]
    assert all(code in code_counts[keys[i][0]] for i, _, code in actual)
    eval_rows = [(*keys[i], code) for i, held_out, code in actual if held_out]
    if len(eval_rows) >= 1000:
        accuracy = np.mean([label == code for _, label, code in eval_rows])
        majority_code = {
            country: max(sorted(counts), key=counts.get)
            for country, counts in code_counts.items()
        }
        baseline_accuracy = np.mean(
            [label == majority_code[country] for country, label, _ in eval_rows]
        )
        assert accuracy >= baseline_accuracy + 0.25


@pytest.mark.parametrize(
    ("learn", "other_answer"),
    [
        (estimates.impute_population, ("00", 10**9)),
        (estimates.predict_region_code, ("02", 1)),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, tmp_path, learn, other_answer
):
    def fit_predict(name, held_out_label):
        labels = [
            held_out_label if i % 5 == 0 else (f"0{i % 2}", 10 * i) for i in range(60)
        ]
        cities = [
            (i, "aa", "x", "X", *label, i / 7, 1.0) for i, label in enumerate(labels)
        ]
        tables = {
            "cities": cities,
            "regions": [("AA", f"0{code}", "r") for code in range(3)],
        }
        return rows(learn(spark, gazetteers.write(tmp_path / name, tables)))

    assert fit_predict("one", ("00", 1)) == fit_predict("other", other_answer) != []


@pytest.mark.parametrize(
    "learn", [estimates.impute_population, estimates.predict_region_code]
)
def test_predictions_match_when_model_is_too_large_to_broadcast(
    spark, awkward, configure, learn
):
    expected = rows(learn(spark, awkward))
    configure(gazetteers.LARGE_INPUT_SETTINGS)
    assert rows(learn(spark, awkward)) == expected
