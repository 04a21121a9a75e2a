"""Tests for model quality on held-out data and behaviour with little or no training data."""

import json
from collections import defaultdict
from datetime import date

import pytest
from pyspark.ml import PipelineModel

from pitchlake.models import outcomes, pitch_shapes, recommendations
from pitchlake.plans.defaults import SUGGESTIONS_TEST_FROM
from pitchlake.plans.models import queries
from tests.support import as_rows, at, rows, run_sql, table

TEST_START_DATE = date(2024, 7, 1)
MEASUREMENT_COLUMNS = (
    *("rel_speed", "spin_rate", "induced_vert_break", "horz_break"),
    *("plate_loc_side", "plate_loc_height", "exit_speed", "angle", "distance"),
)


def report(output_dir):
    (part_file,) = output_dir.glob("report/part-*")
    return json.loads(part_file.read_text())


@pytest.mark.parametrize(
    ("query", "label", "prediction", "highest", "error_ratio"),
    [
        (queries.called_strike_model, "label", "strike_chance", 1, 0.5),
        (queries.swing_miss_model, "label", "miss_chance", 1, 0.99),
        (queries.hit_probability_model, "label", "hit_chance", 1, 0.9),
        (queries.estimate_hit_distance, "distance", "estimated_distance", 1000, 0.25),
    ],
)
def test_models_beat_mean_baseline_on_test_split(
    spark, large_data_dir, tmp_path, query, label, prediction, highest, error_ratio
):
    scored = query(spark, large_data_dir, str(tmp_path)).toPandas()
    train = scored[scored["split"] == "train"]
    test = scored[scored["split"] == "test"]
    mse = ((test[prediction] - test[label]) ** 2).mean()
    baseline_mse = ((train[label].mean() - test[label]) ** 2).mean()

    assert scored[prediction].between(0, highest).all()
    assert mse <= error_ratio * baseline_mse
    assert list(report(tmp_path).values()) == pytest.approx(
        [len(train), len(test), mse, baseline_mse]
    )


def test_pitch_classifier_is_accurate_and_saved_model_scores_raw_input(
    spark, large_data_dir, tmp_path
):
    scored = queries.classify_pitch_types(
        spark, large_data_dir, str(tmp_path)
    ).toPandas()
    test = scored[scored["split"] == "test"]
    accuracy = (test["predicted_type"] == test["label"]).mean()

    assert accuracy >= 0.8
    assert report(tmp_path)["accuracy"] == pytest.approx(accuracy)
    assert scored["predicted_type"].notna().all()
    curveball = table(
        spark,
        "pitches",
        [dict(zip(MEASUREMENT_COLUMNS, (75, 2500, -12, -9), strict=False))],
    )
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert rows(loaded_model.transform(curveball), "predicted_type") == [("Curveball",)]


def test_clusters_explain_most_of_the_variance(spark, data_dir, tmp_path):
    clustered = queries.cluster_pitch_shapes(spark, data_dir, str(tmp_path)).toPandas()
    features = clustered.drop(columns=["game_id", "pitch_number", "cluster_id"])
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(clustered["cluster_id"]).transform("mean")

    assert set(clustered["cluster_id"]) <= set(range(7))
    assert (residuals**2).sum().sum() <= 0.3 * (scaled**2).sum().sum()
    centroids = rows(
        spark.read.json(str(tmp_path / "centres")), "cluster_id", "spin_rate"
    )
    assert dict(centroids) == pytest.approx(
        clustered.groupby("cluster_id")["spin_rate"].mean().to_dict()
    )


@pytest.mark.parametrize(
    ("learn", "only_answer"),
    [
        (outcomes.miss_chances, 0.0),
        (outcomes.hit_chances, 1.0),
        (outcomes.hit_distances, 50.0),
        (pitch_shapes.predict_pitch_types, "Slider"),
    ],
)
def test_predicts_sole_training_label_or_null_without_training_data(
    spark, tmp_path, learn, only_answer
):
    labels = {
        "pitch_call": "InPlay",
        "play_result": "Single",
        "auto_pitch_type": "Slider",
    }
    train_row = {
        "pitch_date": date(2024, 6, 30),
        **dict.fromkeys(MEASUREMENT_COLUMNS, 50.0),
        **labels,
    }
    undated_row = {**dict.fromkeys(MEASUREMENT_COLUMNS, -1e300), **labels}

    trained_df = learn(
        table(spark, "pitches", [train_row, undated_row]),
        TEST_START_DATE,
        str(tmp_path / "one"),
    )
    untrained_df = learn(
        table(spark, "pitches", [undated_row]), TEST_START_DATE, str(tmp_path / "none")
    )
    assert [row[-1] for row in rows(trained_df)] == [pytest.approx(only_answer)] * 2
    assert rows(untrained_df, "split", untrained_df.columns[-1]) == [("test", None)]


@pytest.mark.parametrize("copies", [0, 1, 5])
def test_identical_shapes_share_one_cluster(spark, copies):
    pitches = table(
        spark, "pitches", [dict.fromkeys(MEASUREMENT_COLUMNS, 1.0)] * copies + [{}]
    )
    assert rows(pitch_shapes.cluster_shapes(pitches), "cluster_id") == [(0,)] * copies


def test_recommendations_exclude_seen_widgets_and_meet_min_hit_rate(
    spark, large_data_dir, tmp_path
):
    recommended = defaultdict(list)
    train_widgets = defaultdict(set)
    test_widgets = defaultdict(set)
    for user, _, widget in rows(
        queries.recommend_widgets(spark, large_data_dir, str(tmp_path))
    ):
        recommended[user].append(widget)
    launches = run_sql(
        large_data_dir, "FROM widget_launches WHERE COLUMNS(*) IS NOT NULL"
    )
    for widget, user, launched_at in as_rows(launches):
        (train_widgets if launched_at < SUGGESTIONS_TEST_FROM else test_widgets)[
            user
        ].add(widget)
    known_widgets = set().union(*train_widgets.values())
    candidates = {
        user: known_widgets - widgets for user, widgets in train_widgets.items()
    }
    hits = [
        bool(test_widgets[user] & set(recommended[user]))
        for user in train_widgets
        if test_widgets[user] & candidates[user]
    ]

    for user, widgets in recommended.items():
        assert (
            len(widgets)
            == len(candidates[user] & set(widgets))
            == min(5, len(candidates[user]))
        )
    assert recommended.keys() == train_widgets.keys()
    assert sum(hits) >= 0.4 * len(hits)
    assert report(tmp_path) == pytest.approx(
        {"test_users": len(hits), "hit_share": sum(hits) / len(hits)}
    )


def test_recommends_all_candidates_when_below_limit(spark):
    interactions = (
        [(1, widget) for widget in range(8)]
        + [(2, widget) for widget in range(6)]
        + [(3, 9)]
    )
    launches = table(
        spark,
        "widget_launches",
        [(widget, user, at("2024-01-01")) for user, widget in interactions],
    )
    result_df = recommendations.suggest_widgets(
        recommendations.build_launch_history(launches, at("2025-01-01"))
    )
    assert rows(result_df) == [
        (1, 1, 9),
        (2, 1, 6),
        (2, 2, 7),
        (2, 3, 9),
        *((3, n + 1, n) for n in range(5)),
    ]
