"""Parse the stats API's raw roster and game log responses into typed rows."""

import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import batch_stamp, to_iso
from millrace.operators.cleaning import tag_rows
from millrace.operators.duplicates import latest_per_key
from millrace.operators.warehouse_types import discover_fields, with_first_seen
from millrace.plans.hockey.archive import (
    GOALTENDING_STATS,
    MATCHUP_COLUMNS,
    PLAYER_COLUMNS,
    SKATER_STATS,
    flat_players,
    typed_games,
)
from millrace.sources.json_records import (
    explode_groups,
    explode_records,
    with_parsed_json,
)
from millrace.sources.parquet import read_table, store, write_output
from millrace.storage import files
from millrace.storage.scratch import cached, new_scratch_path
from millrace.tables.staging import expiration_time

log = logging.getLogger(__name__)

CURRENT_SEASON = "20242025"

# The API's game type for the regular season; 1 is the pre-season and 3 the playoffs.
REGULAR_SEASON = 2

ROSTER_GROUPS = ("forwards", "defensemen", "goalies")
ALL_STATS = (*SKATER_STATS, "hits", *GOALTENDING_STATS, "saves")

# Response body field types, keyed by column name. The API uses camelCase keys.
_PLAYER_FIELDS = {
    "id": "bigint",
    "headshot": "string",
    "first_name": "variant",
    "last_name": "variant",
    "sweater_number": "bigint",
    "position_code": "string",
    "shoots_catches": "string",
    "height_in_centimeters": "bigint",
    "weight_in_kilograms": "bigint",
    "birth_date": "string",
    "birth_country": "string",
}
_GAME_FIELDS = {
    **dict.fromkeys(("game_id", *ALL_STATS), "bigint"),
    **dict.fromkeys(("game_date", *MATCHUP_COLUMNS, "decision", "toi"), "string"),
    "save_pctg": "double",
}
_COMMON_NAME_FIELDS = ("common_name", "opponent_common_name")


def to_json_key(column: str) -> str:
    """Convert a snake_case column name to the API's camelCase JSON key."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


def _to_column_name(key: str) -> str:
    return re.sub("(?=[A-Z])", "_", key).lower()


def _build_array_schema(fields: Mapping[str, str]) -> str:
    return f"array<struct<{','.join(f'{to_json_key(name)}:{data_type}' for name, data_type in fields.items())}>>"


def parse_responses(responses: DataFrame, document_schema: str) -> DataFrame:
    """Add each response's parsed ``document`` or ``failure`` reason; only failures keep a body."""
    status = F.col("http_status")
    body = F.when(status == 200, F.col("body"))
    failure = (
        F.when(status.isNull(), "timeout")
        .when(status != 200, "http_error")
        .when(F.col("document").isNull(), "unreadable")
    )
    parsed = with_parsed_json(responses, body, document_schema, "document")
    return tag_rows(
        parsed, failure=failure, body=F.when(failure.isNotNull(), F.col("body"))
    )


def parse_rosters(responses: DataFrame) -> DataFrame:
    """Apply :func:`parse_responses` to responses containing a team's three player arrays."""
    groups = ",".join(
        f"{group}:{_build_array_schema(_PLAYER_FIELDS)}" for group in ROSTER_GROUPS
    )
    return parse_responses(responses, f"struct<{groups}>")


def parse_game_logs(
    responses: DataFrame, extra_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply :func:`parse_responses` to responses containing an array of games."""
    return parse_responses(
        responses, _build_array_schema({**_GAME_FIELDS, **(extra_fields or {})})
    )


def failed_answers(responses: DataFrame) -> DataFrame:
    """Filter parsed responses to failures, with their request, body and failure reason."""
    return responses.filter(F.col("failure").isNotNull()).drop("document")


def explode_roster_entries(responses: DataFrame) -> DataFrame:
    """Explode parsed responses into one flat row per player, with request metadata."""
    request_columns = ["response_id", "run_at", "team_abbr", "season_id"]
    entries = explode_groups(responses, "document", ROSTER_GROUPS, request_columns)
    entries = entries.toDF(*map(_to_column_name, entries.columns)).filter(
        F.col("id").isNotNull()
    )
    return tag_rows(
        flat_players(entries),
        current_team=F.col("team_abbr"),
        season_id=F.col("season_id").cast("long"),
    )


def explode_raw_game_entries(responses: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode parsed responses into one row per game, preserving raw field values."""
    entries = explode_records(responses, "document", keep)
    return entries.toDF(*map(_to_column_name, entries.columns))


def explode_game_entries(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode parsed responses into one typed row per game, with request metadata.

    Games whose date or time on ice cannot be parsed are retained and marked ``flagged``. The
    response columns in ``keep`` are passed through.
    """
    request_columns = ["response_id", "run_at", "player_id", "season_id", "game_type"]
    responses = responses.withColumns(
        {c: F.col(c).cast("long") for c in ("player_id", "season_id")}
    )
    fields = map(
        _to_column_name, responses.schema["document"].dataType.elementType.names
    )
    return typed_games(
        explode_raw_game_entries(responses, [*request_columns, *keep])
    ).select(
        "run_at",
        "response_id",
        "entry_no",
        "player_id",
        "season_id",
        "game_type",
        "game_id",
        "game_date",
        *MATCHUP_COLUMNS,
        *ALL_STATS,
        *[field for field in fields if field not in _GAME_FIELDS],
        "toi_in_seconds",
        (F.isnull("game_date") | F.isnull("toi_in_seconds")).alias("flagged"),
        *keep,
    )


def _report_failures(responses: DataFrame, path: str) -> None:
    failure_count = write_output(failed_answers(responses).distinct(), path)
    if failure_count:
        log.warning(
            "%d failed or unreadable answers are listed in %s", failure_count, path
        )


def roster_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one flat row per run, season, team and player, and report failed responses."""
    output_dir = output_dir or new_scratch_path(spark, "rosters")
    with cached(
        parse_rosters(read_table(spark, data_dir, "roster_responses"))
    ) as responses:
        _report_failures(responses, files.join(output_dir, "failed_roster_answers"))
        players = latest_per_key(
            explode_roster_entries(responses),
            ["run_at", "season_id", "current_team", "id"],
            ["response_id", "entry_no"],
        )
        players = players.select("run_at", "season_id", *PLAYER_COLUMNS)
        return store(players, files.join(output_dir, "rosters"))


def game_log_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the games from each request's latest valid response, and report failed responses."""
    output_dir = output_dir or new_scratch_path(spark, "game-logs")
    with cached(
        parse_game_logs(read_table(spark, data_dir, "gamelog_responses"))
    ) as responses:
        _report_failures(responses, files.join(output_dir, "failed_game_log_answers"))
        latest_responses = latest_per_key(
            responses.filter(F.col("failure").isNull()),
            ["player_id", "season_id", "game_type"],
            ["run_at", "response_id"],
        )
        return store(
            explode_game_entries(latest_responses).drop("run_at"),
            files.join(output_dir, "game_logs"),
        )


def games_as_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw fields of every game in every valid response; missing fields are null.

    Team nicknames are objects of localized names and are returned as JSON strings.
    """
    nickname_fields = dict.fromkeys(_COMMON_NAME_FIELDS, "variant")
    responses = parse_game_logs(
        read_table(spark, data_dir, "gamelog_responses"), nickname_fields
    )
    json_columns = {
        name: F.nullif(F.to_json(name), F.lit("null")) for name in nickname_fields
    }
    return explode_raw_game_entries(responses, ["response_id"]).withColumns(
        json_columns
    )


def games_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each game to its source request. Response bodies omit the player and season."""
    responses = parse_game_logs(read_table(spark, data_dir, "gamelog_responses"))
    return explode_game_entries(responses).select(
        "response_id", "entry_no", "game_id", "player_id", "season_id", "game_type"
    )


def roster_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid roster response's players, numbered across its three position groups."""
    responses = parse_rosters(read_table(spark, data_dir, "roster_responses"))
    return explode_roster_entries(responses).select(
        "response_id", "entry_no", *PLAYER_COLUMNS
    )


def fetch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game log response's batch ID, ISO fetch time and staging expiration time."""
    return read_table(spark, data_dir, "gamelog_responses").select(
        "response_id",
        batch_stamp("run_at").alias("batch_id"),
        to_iso("fetched_at").alias("fetched_at_iso"),
        expiration_time("run_at").alias("expires_at"),
    )


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and types in each run's game log responses, flagging new fields."""
    responses = read_table(spark, data_dir, "gamelog_responses").filter(
        "http_status = 200"
    )
    bodies = responses.select("response_id", "run_at", "body").distinct()
    return with_first_seen(discover_fields(bodies, "run_at", "body"), "run_at")
