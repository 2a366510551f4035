"""Compare jobs with exact results to their reference SQL on sample, edge-case and empty tables."""

import pytest

from millrace.errors import SourceError
from millrace.plans import overview, overview_sql
from millrace.plans.hockey import (
    audits,
    audits_sql,
    browsing,
    browsing_sql,
    goalies,
    goalies_sql,
    ingest,
    ingest_sql,
    league_database,
    league_database_sql,
    performance,
    performance_sql,
    reconciliation,
    reconciliation_sql,
    responses,
    responses_sql,
    rosters,
    rosters_sql,
    scoring,
    scoring_sql,
    sync,
    sync_sql,
    teams,
    teams_sql,
    warehouse,
    warehouse_sql,
)
from millrace.plans.runlogs import runs, runs_sql
from millrace.plans.subscribers import (
    identity,
    identity_sql,
    inspection,
    inspection_sql,
    mart,
    mart_sql,
    publish,
    reports,
    reports_sql,
    steps,
    steps_sql,
)
from millrace.plans.words import vocabulary, vocabulary_sql
from millrace.streaming import fetches, games, results_sql, subscribers, words
from tests.support import make_stream_folders, assert_matches_sql

SQL_BY_JOB = {
    mart.subscriber_mart: mart_sql.SUBSCRIBER_MART,
    publish.subscriber_audit_and_publish: mart_sql.SUBSCRIBER_AUDIT_AND_PUBLISH,
    steps.distinct_students: steps_sql.DISTINCT_STUDENTS,
    steps.student_contacts: steps_sql.STUDENT_CONTACTS,
    steps.student_number_texts: steps_sql.STUDENT_NUMBER_TEXTS,
    steps.filled_number_texts: steps_sql.FILLED_NUMBER_TEXTS,
    steps.student_numbers: steps_sql.STUDENT_NUMBERS,
    steps.students_with_dimensions: steps_sql.STUDENTS_WITH_DIMENSIONS,
    steps.path_completions: steps_sql.PATH_COMPLETIONS,
    steps.mart_row_count_check: steps_sql.MART_ROW_COUNT_CHECK,
    steps.mart_null_check: steps_sql.MART_NULL_CHECK,
    inspection.subscriber_source_profile: inspection_sql.SUBSCRIBER_SOURCE_PROFILE,
    inspection.source_duplicates: inspection_sql.SOURCE_DUPLICATES,
    inspection.student_null_shares: inspection_sql.STUDENT_NULL_SHARES,
    inspection.incomplete_students: inspection_sql.INCOMPLETE_STUDENTS,
    inspection.missing_value_patterns: inspection_sql.MISSING_VALUE_PATTERNS,
    inspection.study_time_outliers: inspection_sql.STUDY_TIME_OUTLIERS,
    inspection.students_through_csv: inspection_sql.STUDENTS_THROUGH_CSV,
    reports.path_completion_report: reports_sql.PATH_COMPLETION_REPORT,
    reports.subscriber_changelog: reports_sql.SUBSCRIBER_CHANGELOG,
    reports.snapshot_drift: reports_sql.SNAPSHOT_DRIFT,
    identity.duplicate_identities: identity_sql.DUPLICATE_IDENTITIES,
    identity.near_duplicate_subscribers: identity_sql.NEAR_DUPLICATE_SUBSCRIBERS,
    identity.subscriber_identity_clusters: identity_sql.SUBSCRIBER_IDENTITY_CLUSTERS,
    runs.parse_run_logs: runs_sql.PARSE_RUN_LOGS,
    runs.run_status_from_logs: runs_sql.RUN_STATUS_FROM_LOGS,
    runs.run_ledger: runs_sql.RUN_LEDGER,
    runs.failure_recovery: runs_sql.FAILURE_RECOVERY,
    vocabulary.build_vocabulary: vocabulary_sql.BUILD_VOCABULARY,
    vocabulary.words_of_length: vocabulary_sql.WORDS_OF_LENGTH,
    vocabulary.export_words_of_length: vocabulary_sql.EXPORT_WORDS_OF_LENGTH,
    vocabulary.word_frequencies: vocabulary_sql.WORD_FREQUENCIES,
    responses.roster_dimension: responses_sql.ROSTER_DIMENSION,
    responses.game_log_facts: responses_sql.GAME_LOG_FACTS,
    responses.response_schema_drift: responses_sql.RESPONSE_SCHEMA_DRIFT,
    responses.games_as_sent: responses_sql.GAMES_AS_SENT,
    responses.roster_listings: responses_sql.ROSTER_LISTINGS,
    responses.games_by_request: responses_sql.GAMES_BY_REQUEST,
    responses.fetch_times: responses_sql.FETCH_TIMES,
    ingest.skater_season_ingest: ingest_sql.SKATER_SEASON_INGEST,
    ingest.goalie_season_ingest: ingest_sql.GOALIE_SEASON_INGEST,
    warehouse.warehouse_load: warehouse_sql.WAREHOUSE_LOAD,
    warehouse.stage_with_retention: warehouse_sql.STAGE_WITH_RETENTION,
    warehouse.goalie_games_by_day: warehouse_sql.GOALIE_GAMES_BY_DAY,
    league_database.league_database_load: league_database_sql.LEAGUE_DATABASE_LOAD,
    league_database.team_dimension: league_database_sql.TEAM_DIMENSION,
    league_database.goalie_log_table: league_database_sql.GOALIE_LOG_TABLE,
    performance.player_performance: performance_sql.PLAYER_PERFORMANCE,
    performance.goalie_performance: performance_sql.GOALIE_PERFORMANCE,
    performance.games_of_nationals: performance_sql.GAMES_OF_NATIONALS,
    performance.performance_as_of_roster: performance_sql.PERFORMANCE_AS_OF_ROSTER,
    performance.scoring_by_player_attributes: performance_sql.SCORING_BY_PLAYER_ATTRIBUTES,
    rosters.tallest_players: rosters_sql.TALLEST_PLAYERS,
    rosters.oldest_goalies: rosters_sql.OLDEST_GOALIES,
    rosters.goalies_from_country: rosters_sql.GOALIES_FROM_COUNTRY,
    rosters.player_roles: rosters_sql.PLAYER_ROLES,
    rosters.player_labels: rosters_sql.PLAYER_LABELS,
    rosters.usual_spellings: rosters_sql.USUAL_SPELLINGS,
    rosters.export_rosters: rosters_sql.EXPORT_ROSTERS,
    rosters.coded_values: rosters_sql.CODED_VALUES,
    rosters.roster_history: rosters_sql.ROSTER_HISTORY,
    scoring.top_scorers: scoring_sql.TOP_SCORERS,
    scoring.best_games: scoring_sql.BEST_GAMES,
    scoring.team_scoring: scoring_sql.TEAM_SCORING,
    scoring.skater_season_totals: scoring_sql.SKATER_SEASON_TOTALS,
    scoring.team_scoring_leaders: scoring_sql.TEAM_SCORING_LEADERS,
    scoring.point_streaks: scoring_sql.POINT_STREAKS,
    scoring.points_race: scoring_sql.POINTS_RACE,
    scoring.skater_careers: scoring_sql.SKATER_CAREERS,
    goalies.qualified_rate_leaders: goalies_sql.QUALIFIED_RATE_LEADERS,
    goalies.rolling_rate_trend: goalies_sql.ROLLING_RATE_TREND,
    goalies.game_save_rates: goalies_sql.GAME_SAVE_RATES,
    goalies.team_save_rates: goalies_sql.TEAM_SAVE_RATES,
    goalies.goalie_season_totals: goalies_sql.GOALIE_SEASON_TOTALS,
    goalies.qualifying_games: goalies_sql.QUALIFYING_GAMES,
    goalies.qualified_goalies: goalies_sql.QUALIFIED_GOALIES,
    goalies.rolling_save_rates: goalies_sql.ROLLING_SAVE_RATES,
    goalies.daily_save_rates: goalies_sql.DAILY_SAVE_RATES,
    goalies.goalie_vs_league_average: goalies_sql.GOALIE_VS_LEAGUE_AVERAGE,
    teams.team_standings: teams_sql.TEAM_STANDINGS,
    teams.home_road_splits: teams_sql.HOME_ROAD_SPLITS,
    teams.team_calendar: teams_sql.TEAM_CALENDAR,
    audits.game_record_validation: audits_sql.GAME_RECORD_VALIDATION,
    audits.orphan_references: audits_sql.ORPHAN_REFERENCES,
    audits.load_merge_audit: audits_sql.LOAD_MERGE_AUDIT,
    audits.stat_corrections: audits_sql.STAT_CORRECTIONS,
    audits.goal_reconciliation: audits_sql.GOAL_RECONCILIATION,
    browsing.all_game_records: browsing_sql.ALL_GAME_RECORDS,
    browsing.archive_profile: browsing_sql.ARCHIVE_PROFILE,
    browsing.first_and_last_records: browsing_sql.FIRST_AND_LAST_RECORDS,
    browsing.numbered_games: browsing_sql.NUMBERED_GAMES,
    browsing.ice_times: browsing_sql.ICE_TIMES,
    browsing.game_dates: browsing_sql.GAME_DATES,
    browsing.goalie_bounds: browsing_sql.GOALIE_BOUNDS,
    overview.check_primary_keys: overview_sql.CHECK_PRIMARY_KEYS,
    overview.describe_numeric: overview_sql.DESCRIBE_NUMERIC,
    reconciliation.warehouse_reconciliation: reconciliation_sql.WAREHOUSE_RECONCILIATION,
    sync.season_warehouse_sync: sync_sql.SEASON_WAREHOUSE_SYNC,
}

SQL_BY_STREAM_JOB = {
    games.stream_incremental_upsert: results_sql.STREAM_INCREMENTAL_UPSERT,
    games.stream_top_scorers: results_sql.STREAM_TOP_SCORERS,
    games.stream_goalie_form: results_sql.STREAM_GOALIE_FORM,
    fetches.stream_response_ingest: results_sql.STREAM_RESPONSE_INGEST,
    fetches.stream_fetch_completeness: results_sql.STREAM_FETCH_COMPLETENESS,
    fetches.stream_fetch_health: results_sql.STREAM_FETCH_HEALTH,
    subscribers.stream_subscriber_progress: results_sql.STREAM_SUBSCRIBER_PROGRESS,
    subscribers.stream_error_incidents: results_sql.STREAM_ERROR_INCIDENTS,
    words.stream_vocabulary: results_sql.STREAM_VOCABULARY,
}

JOBS_REQUIRING_TEAMS = (ingest.skater_season_ingest, ingest.goalie_season_ingest)

JOBS_WITH_SKEW_HANDLING = (
    audits.goal_reconciliation,
    audits.load_merge_audit,
    audits.stat_corrections,
    goalies.daily_save_rates,
    goalies.goalie_vs_league_average,
    goalies.rolling_save_rates,
    inspection.study_time_outliers,
    performance.performance_as_of_roster,
    rosters.roster_history,
    runs.failure_recovery,
    runs.parse_run_logs,
    runs.run_ledger,
    runs.run_status_from_logs,
    scoring.point_streaks,
    scoring.points_race,
    scoring.skater_careers,
    scoring.skater_season_totals,
    scoring.team_scoring_leaders,
    scoring.top_scorers,
    teams.home_road_splits,
    teams.team_calendar,
    teams.team_standings,
)


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@parametrize_jobs(SQL_BY_JOB)
def test_matches_sql_on_sample_and_edge_case_rows(spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir), odd_dir, SQL_BY_JOB[job])


@parametrize_jobs(JOBS_WITH_SKEW_HANDLING)
def test_matches_sql_when_most_groups_exceed_skew_threshold(
    spark, odd_dir, tiny_group_limit, job
):
    assert_matches_sql(job(spark, odd_dir), odd_dir, SQL_BY_JOB[job])


@parametrize_jobs([job for job in SQL_BY_JOB if job not in JOBS_REQUIRING_TEAMS])
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, SQL_BY_JOB[job])


@parametrize_jobs(SQL_BY_STREAM_JOB)
@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_streaming_job_matches_sql(spark, request, tmp_path, tables, job):
    data_dir = make_stream_folders(request.getfixturevalue(tables), tmp_path)
    assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_STREAM_JOB[job])


@parametrize_jobs(JOBS_REQUIRING_TEAMS)
def test_ingest_aborts_without_teams(spark, empty_dir, job):
    with pytest.raises(SourceError, match="no teams"):
        job(spark, empty_dir)
