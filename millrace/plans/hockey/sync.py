"""End-to-end season sync from the API to both production tables, with an inferred schema.

Rows are selected, cleaned and merged as in :mod:`ingest`, but every game or player field returned
by the API becomes a column. Each keeps its source name and gets the narrowest warehouse type.
"""

import logging
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import SchemaConflictError
from millrace.functions import named
from millrace.functions.nested import get_variant_field
from millrace.functions.parsing import parse_date, parse_duration
from millrace.operators.cleaning import union_with_source
from millrace.operators.warehouse_types import (
    SPARK_TYPES,
    normalize_types,
    get_warehouse_schema,
)
from millrace.plans.hockey import responses
from millrace.plans.hockey.archive import DAY_KEY, GOALIE, SKATER, Role
from millrace.plans.hockey.fetcher import Fetcher
from millrace.plans.hockey.ingest import SeasonIngest
from millrace.plans.hockey.responses import (
    CURRENT_SEASON,
    REGULAR_SEASON,
    ROSTER_GROUPS,
)
from millrace.plans.hockey.season_feed import METADATA_COLUMNS
from millrace.sources.parquet import read_table
from millrace.storage.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

MAX_COLUMNS = 2_000

# Fields that are not stored: nicknames, the raw time-on-ice string, imperial units and birthplace.
EXCLUDED_FIELDS = (
    "commonName",
    "opponentCommonName",
    "toi",
    "heightInInches",
    "weightInPounds",
    "birthCity",
    "birthStateProvince",
)
NAME_FIELDS = ("firstName", "lastName")

_KEY = ("gameDate", "gameId", "playerId")
_OBJECT_ARRAY_TYPE = "array<map<string,variant>>"

# Narrowest to widest: each type can represent the values of the preceding types.
_TYPE_WIDENING_ORDER = ("INT64", "FLOAT", "STRING")
_VALUE_COLUMNS = {"INT64": "int_value", "FLOAT": "float_value", "STRING": "text_value"}


def season_warehouse_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season_id: str = CURRENT_SEASON,
    game_type: int = REGULAR_SEASON,
    fetcher: Fetcher | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Fetch a season, load all fields for both roles, and return one row per stored value.

    ``fetcher`` requests data for the teams in ``data_dir`` and lands the responses there. Pass the
    same ``run_at`` to resume an interrupted fetch. Without a fetcher, previously landed runs are
    loaded. Nothing is loaded if there are no teams. A column's type is set by the first run that
    contains it; a later incompatible value raises :class:`SchemaConflictError` before that table
    is modified.
    """
    output_dir = output_dir or new_scratch_path(spark, "warehouse")
    job = SeasonSync(spark, output_dir, [SKATER, GOALIE], season_id, game_type)
    if read_table(spark, data_dir, "teams").isEmpty():
        log.warning("there are no teams in %s, so nothing is loaded", data_dir)
    else:
        if fetcher is not None:
            run_at = run_at or datetime.now(UTC).replace(tzinfo=None)
            fetcher.run(spark, data_dir, run_at, season_id, game_type)
        job.run(data_dir)
    return union_with_source(
        {role.name: _cells(job.read(role)) for role in job.feeds}, "player_role"
    )


class SeasonSync(SeasonIngest):
    """A :class:`SeasonIngest` that keeps game and player fields in maps until type inference."""

    table_suffix, key, whole_rows = "all_fields", _KEY, False

    def read(self, role: Role) -> DataFrame:
        """Read the role's production table, creating it if it does not exist."""
        production = self.feeds[role].production
        production.declare("gameDate timestamp_ntz, gameId bigint, playerId bigint")
        return production.read().drop(*METADATA_COLUMNS)

    def _result(self, role: Role, games: DataFrame) -> DataFrame:
        return self.read(role)

    def _parse_rosters(self, rosters: DataFrame) -> DataFrame:
        group_fields = ",".join(
            f"{group}:{_OBJECT_ARRAY_TYPE}" for group in ROSTER_GROUPS
        )
        return responses.parse_responses(rosters, f"struct<{group_fields}>")

    def _parse_logs(self, logs: DataFrame) -> DataFrame:
        return responses.parse_responses(logs, _OBJECT_ARRAY_TYPE)

    def _roster_entries(self, responses_df: DataFrame) -> DataFrame:
        players = F.flatten(
            F.array_compact(F.array(*[f"document.{g}" for g in ROSTER_GROUPS]))
        )
        entries = responses_df.select(
            "*", F.posexplode(players).alias("entry_no", "player")
        )
        return entries.select(
            "run_at",
            "response_id",
            "entry_no",
            "player",
            F.col("team_abbr").alias("current_team"),
            _value("player", "id", "bigint").alias("id"),
            _value("player", "positionCode", "string").alias("position_code"),
        ).dropna(subset="id")

    def _game_entries(self, responses_df: DataFrame) -> DataFrame:
        player_exprs = {
            "currentTeam": F.col("current_team"),
            "seasonId": F.col("season_id").cast("bigint"),
            **{
                name: get_variant_field(F.col("player")[name], "default")
                for name in NAME_FIELDS
            },
        }
        game_exprs = {"toiInSeconds": parse_duration(_value("game", "toi", "string"))}
        reserved = [
            name.lower()
            for name in (*player_exprs, *game_exprs, *_KEY, *METADATA_COLUMNS)
        ]

        def filter_fields(map_column: str) -> Column:
            return F.map_filter(
                map_column,
                lambda k, _: ~k.isin(*EXCLUDED_FIELDS, "") & ~F.lower(k).isin(reserved),
            )

        def to_variant_maps(exprs: dict[str, Column]) -> list[Column]:
            return [
                F.create_map(F.lit(name), expr.cast("variant"))
                for name, expr in exprs.items()
            ]

        # Compute player fields before the explode: once per response rather than once per game.
        responses_df = responses_df.withColumn(
            "player",
            F.map_concat(filter_fields("player"), *to_variant_maps(player_exprs)),
        )
        games = responses_df.select(
            "*", F.posexplode("document").alias("entry_no", "game")
        )
        player_fields = F.map_filter(
            "player", lambda k, _: k.isin(*player_exprs) | F.isnull(F.col("game")[k])
        )
        fields = F.map_concat(
            filter_fields("game"), player_fields, *to_variant_maps(game_exprs)
        )
        return games.select(
            "run_at",
            "batch_id",
            "response_id",
            "entry_no",
            "role",
            parse_date(_value("game", "gameDate", "string")).alias("game_date"),
            _value("game", "gameId", "bigint").alias("game_id"),
            F.col("player_id").cast("bigint"),
            fields.alias("fields"),
        )

    def _rows_by_run(
        self, role: Role, games: DataFrame, batch_ids: Collection[str]
    ) -> dict[str, DataFrame]:
        """Build each run's export, omitting all-null fields and casting to the production types."""
        games = materialize(games, "batch_id")
        inferred_types = _infer_field_types(games, len(batch_ids))
        schema = get_warehouse_schema(self.read(role))
        batch_dfs = {}
        for batch_id in batch_ids:
            columns = dict(zip(_KEY, map(F.col, DAY_KEY)))
            for name, required_type in inferred_types.get(batch_id, {}).items():
                if name not in schema and name.lower() in map(str.lower, schema):
                    log.warning("the field %r differs from a column only in case", name)
                    continue
                target_type = schema.setdefault(name, required_type)
                if _TYPE_WIDENING_ORDER.index(
                    required_type
                ) > _TYPE_WIDENING_ORDER.index(target_type):
                    raise SchemaConflictError(
                        f"{name} is {target_type}, but run {batch_id} needs {required_type}"
                    )
                columns[name] = _value("fields", name, SPARK_TYPES[target_type])
            batch_df = games.filter(F.col("batch_id") == batch_id)
            batch_dfs[batch_id] = normalize_types(
                batch_df.select(*columns.values()).toDF(*columns)
            )
        return batch_dfs


def _value(map_column: str, key: str, data_type: str) -> Column:
    return F.try_variant_get(F.col(map_column)[key], "$", data_type)


def _infer_field_types(games: DataFrame, num_runs: int) -> dict[str, dict[str, str]]:
    """Infer the narrowest type that fits each field's values per run, skipping all-null fields."""
    field_values = games.select("batch_id", F.explode("fields"))
    # Compute each value's variant type once, then classify only the few distinct types.
    variant_types = field_values.groupBy(
        "batch_id", "key", F.schema_of_variant("value").alias("kind")
    ).count()
    variant_type = F.col("kind")
    type_rank = F.when(variant_type == "BIGINT", 0).when(
        variant_type.rlike("^(DECIMAL|DOUBLE)"), 1
    )
    max_rank = F.max(type_rank.when(variant_type != "VOID", 2)).alias("width")
    fields = (
        materialize(variant_types)
        .groupBy("batch_id", "key")
        .agg(max_rank)
        .dropna(subset="width")
    )
    field_rows = fields.limit(num_runs * MAX_COLUMNS + 1).collect()
    if len(field_rows) > num_runs * MAX_COLUMNS:
        raise SchemaConflictError(
            f"the answers hold more than {MAX_COLUMNS} different fields"
        )
    inferred_types = {}
    for batch_id, name, rank in sorted(field_rows):
        inferred_types.setdefault(batch_id, {})[name] = _TYPE_WIDENING_ORDER[rank]
    return inferred_types


def _cells(df: DataFrame) -> DataFrame:
    """Unpivot the non-key columns to one row per non-null value, with one value column per type."""

    def build_cell(name: str, warehouse_type: str) -> Column:
        values = [
            (
                named(name)
                if dtype == warehouse_type
                else F.lit(None).cast(SPARK_TYPES[dtype])
            ).alias(column)
            for dtype, column in _VALUE_COLUMNS.items()
        ]
        labels = F.lit(name).alias("column_name"), F.lit(warehouse_type).alias(
            "warehouse_type"
        )
        return F.struct(*labels, *values)

    cells = F.array(
        *[build_cell(name, dtype) for name, dtype in get_warehouse_schema(df).items()]
    )
    keys = [F.col(old).alias(new) for old, new in zip(_KEY, DAY_KEY)]
    unpivoted = df.select(*keys, F.inline(cells)).filter(
        ~F.col("column_name").isin(*_KEY)
    )
    return unpivoted.dropna(how="all", subset=list(_VALUE_COLUMNS.values()))
