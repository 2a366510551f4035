"""Test that estimates meet error bounds and models beat a constant baseline on held-out data."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from millrace.plans import overview, overview_sql
from millrace.plans.hockey import browsing, browsing_sql, models
from millrace.plans.subscribers import predictions
from millrace.plans.words import vocabulary, vocabulary_sql
from tests.support import assert_rows_equal, load_rows, run_sql, write_tables


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def relative_squared_error(df, label_col: str, prediction_col: str) -> float:
    y_true, y_pred = np.array(
        df.select(label_col, prediction_col).collect(), dtype=float
    ).T
    return np.mean((y_true - y_pred) ** 2) / np.var(y_true)


@pytest.mark.parametrize(
    "job, statement, exact_columns",
    [
        (overview.approx_distinct_profile, overview_sql.EXACT_DISTINCT_PROFILE, 4),
        (browsing.approx_active_players, browsing_sql.EXACT_ACTIVE_PLAYERS, 2),
        (vocabulary.approx_vocabulary_size, vocabulary_sql.EXACT_VOCABULARY_SIZE, 2),
    ],
    ids=["profile", "players", "vocabulary"],
)
def test_approx_distinct_counts(
    spark, sample_dir, odd_dir, empty_dir, job, statement, exact_columns
):
    for data_dir in (sample_dir, odd_dir, empty_dir):
        estimated, exact = (
            {row[:exact_columns]: row[exact_columns:] for row in rows}
            for rows in (
                job(spark, data_dir).collect(),
                run_sql(data_dir, statement)[1],
            )
        )
        assert estimated == {
            key: pytest.approx(counts, rel=0.05, abs=2) for key, counts in exact.items()
        }


def test_approx_quartiles_are_within_rank_tolerance(spark, sample_dir, odd_dir):
    for data_dir in (sample_dir, odd_dir):
        groups = {
            row[:3]: row[3]
            for row in run_sql(data_dir, browsing_sql.TEAM_MEASURE_VALUES)[1]
        }
        for row in browsing.team_quartiles(spark, data_dir).collect():
            values = groups.pop(row[:3])
            size = len(values)
            assert (row.value_count, row.min_value, row.max_value) == (
                size,
                values[0],
                values[-1],
            )
            for fraction, quartile in (
                (0.25, row.p25),
                (0.5, row.p50),
                (0.75, row.p75),
            ):
                assert quartile in values
                assert bisect_left(values, quartile) <= (fraction + 0.01) * size + 1
                assert bisect_right(values, quartile) >= (fraction - 0.01) * size - 1
        assert not groups


def test_sampled_records_are_distinct_source_rows(spark, odd_dir):
    sample = browsing.sample_records(spark, odd_dir)
    _, source_rows = run_sql(
        odd_dir, f"SELECT {', '.join(sample.columns)} FROM skater_games"
    )
    sampled_rows = sample.collect()
    assert len(sampled_rows) == len(set(sampled_rows) & set(source_rows)) == 1000


def test_path_completion_accuracy(spark, sample_dir):
    scored = predictions.path_completion_model(spark, sample_dir)
    assert relative_squared_error(scored, "completed", "probability") <= 0.85


def test_imputation_accuracy(spark, sample_dir):
    held_out = predictions.impute_courses_taken(spark, sample_dir).filter(
        "data_split = 'test'"
    )
    assert relative_squared_error(held_out, "actual", "estimate") <= 0.8


def test_points_forecast_accuracy(spark, sample_dir):
    forecasts = models.skater_points_forecast(spark, sample_dir)
    assert relative_squared_error(forecasts, "points", "expected_points") <= 0.95


def test_game_winner_accuracy(spark, sample_dir):
    forecasts = models.game_winner_model(spark, sample_dir)
    assert relative_squared_error(forecasts, "home_won", "home_win_probability") <= 0.98


@pytest.mark.parametrize(
    "job, target, prediction",
    [
        (predictions.path_completion_model, "time_spent_hrs", "probability"),
        (predictions.impute_courses_taken, "num_course_taken", "estimate"),
    ],
    ids=["completion", "courses"],
)
def test_new_subscriber_labels_do_not_leak(
    spark, odd_dir, tmp_path, job, target, prediction
):
    tables = load_rows(odd_dir, "students", "students_prior", "courses", "student_jobs")
    prior_uuids = {row["uuid"] for row in tables["students_prior"]}
    for row in tables["students"]:
        if row["uuid"] not in prior_uuids and "." in (row[target] or ""):
            row[target] = "99"
    tables["students"].reverse()

    baseline = job(spark, odd_dir).select("uuid", prediction).collect()
    assert baseline and all(0 <= value < 1e15 for _, value in baseline)
    assert_rows_equal(
        job(spark, write_tables(tmp_path, **tables)).select("uuid", prediction),
        baseline,
    )


@pytest.mark.parametrize(
    "job, name, changes",
    [
        (
            models.skater_points_forecast,
            "skater_games",
            {"points": 9, "shots": 9, "toi": "1:00"},
        ),
        (
            models.game_winner_model,
            "goalie_games",
            {"decision": "W", "goals_against": 9},
        ),
    ],
    ids=["points", "winner"],
)
def test_future_data_does_not_leak_into_forecasts(
    spark, odd_dir, tmp_path, job, name, changes
):
    def collect_forecasts_through(data_dir: str, cutoff_date: str):
        forecasts = job(spark, data_dir).drop("points", "home_won")
        return forecasts.filter(f"game_date <= '{cutoff_date}'").collect()

    records = load_rows(odd_dir, name)[name]
    latest_season = max(row["season_id"] for row in records)
    dated_rows = [
        r
        for r in records
        if r["season_id"] == latest_season and len(r["game_date"] or "") == 10
    ]
    cutoff_date = sorted(row["game_date"] for row in dated_rows)[len(dated_rows) // 2]
    for row in dated_rows:
        if row["game_date"] >= cutoff_date:
            row.update(
                {
                    column: value
                    for column, value in changes.items()
                    if row[column] is not None
                }
            )

    baseline = collect_forecasts_through(odd_dir, cutoff_date)
    assert baseline and all(0 <= row[-1] < 100 for row in baseline)
    assert_rows_equal(
        collect_forecasts_through(
            write_tables(tmp_path, **{name: records[::-1]}), cutoff_date
        ),
        baseline,
    )


def test_models_without_training_rows(spark, odd_dir, tmp_path):
    tables = load_rows(
        odd_dir, "students", "courses", "student_jobs", "skater_games", "goalie_games"
    )
    for name in ("skater_games", "goalie_games"):
        tables[name] = [row for row in tables[name] if row["season_id"] == 1]
    data_dir = write_tables(tmp_path, **tables)

    def collect_predictions(job, column):
        return {value for (value,) in job(spark, data_dir).select(column).collect()}

    assert collect_predictions(predictions.path_completion_model, "probability") == {
        0.5
    }
    assert collect_predictions(predictions.impute_courses_taken, "estimate") == {0.0}
    assert collect_predictions(models.game_winner_model, "home_win_probability") == {
        0.5
    }
    assert (
        min(collect_predictions(models.skater_points_forecast, "expected_points")) == 0
    )


def test_style_clusters_are_compact_and_independent_of_row_order(
    spark, sample_dir, tmp_path
):
    rows = models.skater_style_clusters(spark, sample_dir).collect()
    rates = np.array([row[3:7] for row in rows])
    labels = np.array([row.style_id for row in rows])
    features = (rates - rates.mean(axis=0)) / rates.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (features**2).sum()

    reversed_rows = load_rows(sample_dir, "skater_games")["skater_games"][::-1]
    reordered_dir = write_tables(tmp_path, skater_games=reversed_rows)
    assert_rows_equal(models.skater_style_clusters(spark, reordered_dir), rows)


@pytest.mark.parametrize("players", [0, 1, 2])
def test_style_clusters_with_fewer_players_than_clusters(
    spark, odd_dir, tmp_path, players
):
    records = load_rows(odd_dir, "skater_games")["skater_games"]
    subset = [
        row for row in records if row["season_id"] == 1 and row["player_id"] <= players
    ]
    clusters = models.skater_style_clusters(
        spark, write_tables(tmp_path, skater_games=subset)
    )
    assert_rows_equal(
        clusters.select("style_id"), [[style_id] for style_id in range(players)]
    )
