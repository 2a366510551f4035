"""Schema definitions for the source tables."""

_STUDENTS_SCHEMA = """
    uuid bigint, name string, dob string, sex string, contact_info string, job_id string,
    num_course_taken string, current_career_path_id string, time_spent_hrs string
"""

_LOAD_METADATA_FIELDS = "record_id bigint, loaded_at timestamp_ntz"

_GAME_FIELDS = f"""
    {_LOAD_METADATA_FIELDS}, player_id bigint, season_id bigint, game_id bigint, game_date string,
    team_abbrev string, opponent_abbrev string, home_road_flag string,
    common_name map<string,string>, opponent_common_name map<string,string>, toi string,
    goals bigint, assists bigint
"""

_FETCH_METADATA_FIELDS = (
    "response_id bigint, run_at timestamp_ntz, fetched_at timestamp_ntz"
)

SCHEMAS = {
    "students": _STUDENTS_SCHEMA,
    "students_prior": _STUDENTS_SCHEMA,
    "courses": "career_path_id bigint, career_path_name string, hours_to_complete bigint",
    "student_jobs": "job_id bigint, job_category string, avg_salary bigint",
    "run_logs": "log_id bigint, line_no bigint, line string",
    "teams": f"""
        {_LOAD_METADATA_FIELDS}, franchise_id bigint, abbr string, name string, logo string,
        conference struct<abbr:string,name:string>, division struct<abbr:string,name:string>
    """,
    "players": f"""
        {_LOAD_METADATA_FIELDS}, season_id bigint, current_team string, id bigint, headshot string,
        first_name map<string,string>, last_name map<string,string>, sweater_number bigint,
        position_code string, shoots_catches string, height_in_inches bigint,
        weight_in_pounds bigint, height_in_centimeters bigint, weight_in_kilograms bigint,
        birth_date string, birth_city map<string,string>,
        birth_state_province map<string,string>, birth_country string
    """,
    "skater_games": f"""
        {_GAME_FIELDS}, points bigint, plus_minus bigint, power_play_goals bigint,
        power_play_points bigint, game_winning_goals bigint, ot_goals bigint, shots bigint,
        shifts bigint, shorthanded_goals bigint, shorthanded_points bigint, pim bigint
    """,
    "goalie_games": f"""
        {_GAME_FIELDS}, games_started bigint, shots_against bigint, goals_against bigint,
        shutouts bigint, pim bigint, decision string, save_pctg double
    """,
    "roster_responses": f"""
        {_FETCH_METADATA_FIELDS}, team_abbr string, season_id string, http_status bigint, body string
    """,
    "gamelog_responses": f"""
        {_FETCH_METADATA_FIELDS}, player_id string, season_id string, game_type bigint, http_status bigint,
        body string
    """,
    "documents": "doc_id bigint, text string",
}
