"""Fetch every team's roster, then the game log of every rostered player.

Responses are appended to the two response tables read by the season ingest and the streaming jobs.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.measures import zero_if_null
from millrace.functions.times import timestamp_ntz_literal
from millrace.operators.cleaning import tag_rows
from millrace.operators.joins import anti_join, lookup_join
from millrace.operators.ordered import with_global_row_number
from millrace.plans.hockey.archive import read_team_codes
from millrace.plans.hockey.responses import (
    CURRENT_SEASON,
    REGULAR_SEASON,
    parse_rosters,
    explode_roster_entries,
)
from millrace.sources.literals import empty_table
from millrace.sources.parquet import table_path
from millrace.sources.schemas import SCHEMAS
from millrace.sources.service import Fetch, fetch_by_key
from millrace.storage import files


@dataclass(frozen=True)
class Fetcher:
    """Rate-limited client for the roster and game log endpoints of the statistics service.

    ``roster`` receives ``team_abbr`` and ``season_id``; ``game_log`` receives ``player_id``,
    ``season_id`` and ``game_type``. See :func:`millrace.sources.service.fetch_by_key`.

    Extra request parameters, such as a per-team token, come from ``roster_details`` or
    ``game_log_details``: lookup tables with one row per ``team_abbr`` or ``player_id``.
    """

    roster: Fetch
    game_log: Fetch
    requests_per_second: float = 5.0
    roster_details: DataFrame | None = None
    game_log_details: DataFrame | None = None

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        run_at: datetime,
        season_id: str = CURRENT_SEASON,
        game_type: int = REGULAR_SEASON,
    ) -> None:
        """Fetch the season for the teams in ``data_dir`` and append to its response tables.

        A player on multiple rosters is requested once. Rerunning with the same ``run_at`` resumes
        an interrupted run and is a no-op for a completed one.
        """
        teams = read_team_codes(spark, data_dir)
        run_tags = {"run_at": timestamp_ntz_literal(run_at), "season_id": season_id}
        payload_dir = files.join(
            data_dir, "_fetched", f"{run_at:%Y%m%d%H%M%S%f}-{season_id}"
        )

        requests = tag_rows(teams, **run_tags)
        rosters = self._ask(
            self.roster, requests, self.roster_details, f"{payload_dir}/rosters"
        )
        _append_new_responses(rosters, data_dir, "roster_responses")
        roster_entries = explode_roster_entries(
            parse_rosters(tag_rows(rosters, response_id=None))
        )
        players = roster_entries.select(F.col("id").cast("string").alias("player_id"))
        requests = tag_rows(
            players, **run_tags, game_type=F.lit(game_type).cast("long")
        )
        logs = self._ask(
            self.game_log, requests, self.game_log_details, f"{payload_dir}/game_logs"
        )
        _append_new_responses(logs, data_dir, "gamelog_responses")

    def _ask(
        self,
        fetch: Fetch,
        requests: DataFrame,
        details: DataFrame | None,
        payload_dir: str,
    ) -> DataFrame:
        keys = requests.columns
        if details is not None:
            requests = lookup_join(requests.distinct(), details, keys[:1])
        responses = fetch_by_key(
            requests, keys, fetch, payload_dir, self.requests_per_second
        )
        return responses.withColumnRenamed("payload", "body").drop("error")


def _append_new_responses(responses: DataFrame, data_dir: str, table_name: str) -> None:
    """Append responses not yet in the table, continuing from its highest ``response_id``."""
    spark = responses.sparkSession
    path = table_path(data_dir, table_name)
    schema = StructType.fromDDL(SCHEMAS[table_name])
    is_new = not files.exists(spark, path)
    existing = (
        empty_table(spark, schema)
        if is_new
        else spark.read.schema(schema).parquet(path)
    )
    keys = responses.drop("fetched_at", "http_status", "body").columns
    numbered = with_global_row_number(
        anti_join(responses, existing, keys), keys, "response_id"
    )
    max_id = existing.agg(zero_if_null(F.max("response_id"))).scalar()
    new_rows = numbered.withColumn("response_id", F.col("response_id") + max_id)
    new_rows.to(schema).write.mode("append").parquet(path)
