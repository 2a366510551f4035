"""Edge-case test data for every source table.

All data is synthetic, including the malformed JSON and log lines. Values are sampled from
small pools, so duplicate keys, record updates and ties are frequent.
"""

import json
import random
from datetime import datetime, timedelta

from millrace.plans.hockey.archive import GOALIE, SKATER
from millrace.plans.hockey.responses import to_json_key

_NUMBERS = [
    None,
    "0",
    "1",
    "2.0",
    " 3.9 ",
    "+5",
    "-1.5",
    "1e1",
    ".5",
    "7.",
    "20",
    "21",
    "9e14",
]
_INVALID_NUMBERS = [
    "",
    "n/a",
    "NaN",
    "Infinity",
    "7d",
    "0x10",
    "12,5",
    "1e15",
    "\t7",
    "\u0667",
    "7\n",
]
_NAMES = [
    None,
    "",
    " ",
    "Ann Lee",
    " ann lee ",
    "Ann Le",
    "Anna Lee",
    "Ann Léé",
    "Ann Lée",
]
_NAMES += ["Ann Lee🌿", "A", "B", "AB", 'Bo, "Q" \\ Jr', "two\nlines", "null", "#1"]
_CONTACTS = [
    None,
    "",
    "null",
    "{}",
    '"text"',
    '[{"email": "a@x.example"}]',
    "{'email': 'a@x.example'}",
    '{"email": "a@x.example"',
    '{"other": {"email": "a@x.example"}',
    '{"email": "a@x.example", "mailing_address": "1 Elm, Oak"}',
    ' {\n"mailing_address" : "1 Elm, Oak" , "email":"a@x.example"} ',
    '{"email": " A@X.example ", "mailing_address": ""}',
    '{"Email": "b@x.example", "other": {"email": "c@x.example"}, "value": 1, "unread": "x"}',
    '{"email": null, "mailing_address": "\\u00e9 \\"q\\"\\n\\ud83c\\udf3f"}',
]
_DATES = [f"2024-3-{day}" for day in range(1, 28, 2)] + [
    "2024-02-29",
    "2024-03-01",
    "2024-04-10",
]
_INVALID_DATES = [
    None,
    "",
    "2023-02-29",
    "0000-01-01",
    "2024-03-01 ",
    "2024-03-01T00:00",
    "24-3-1",
]
_DURATIONS = [
    "21:34",
    "65:00",
    "1:05:00",
    "0:0",
    "999999999:99",
    None,
    "45",
    "1:2:3:4",
    "1:2\n",
]
_TEAMS = ["AAA", "AAA", "BBB", "BBB", "CCC", "aaa", "", "é/=%", None]
_COUNTS = [0, 0, 1, 1, 2, 3, 30, -1, None]
_LOCALIZED_NAMES = [
    {"default": "Al", "cs": "Ál"},
    {"default": "Al"},
    {"default": "Bo"},
    {"fi": "C"},
    {},
]

# The first two timestamps fall in the US daylight saving time gap, within the same second.
_LOAD_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30, 0, 250_000),
    datetime(2024, 3, 10, 2, 30, 0, 750_000),
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 3, 15),
    datetime(2024, 3, 20),
]
_RUN_TIMESTAMPS = [datetime(2024, 11, 3, 1, 30), datetime(2025, 3, 9, 2, 30)]

_MESSAGES = [
    "run started",
    "source unchanged",
    "export finished",
    "export finished ",
    "duplicates in students: 3",
    "duplicates in two words: 3",
    "rows before join: 10",
    "rows after join: 12",
    "rows after join: 15",
    "rows after join: 1234567890123456789",
    "ERROR - in the text",
    "with a\nline break",
    "",
]
_PREFIXES = ["", "Version 2:", "Version 007: ", "Version 1234567890123456789: "]
_PREFIXES += [f"Version {version}: " for version in (*range(2, 30), 27, 2)]
_MALFORMED_LOG_LINES = [
    "",
    "  in step 3",
    "02/30/2024 10:00:00 - ERROR - no such day",
    "03/01/2024 24:00:00 - ERROR - no such hour",
    "03/01/2024 10:00:00 - error - lower case",
    "03/01/2024 10:00:00 - ERROR -",
    "3/1/2024 10:00:00 - ERROR - unpadded",
]
_TEXTS = [
    None,
    "",
    "The cat, the CAT café it's a x1 zebra",
    "tab\tfeed\nplain\u00a0wide\u3000group\x1dnext\x85line\u2028zero\u200bwidth",
    "\u212aelvin İstanbul ZEBRA zebras Zebra",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for each source table in random order, including some duplicates."""
    rng = random.Random(seed)
    students = [_make_student(rng) for _ in range(150)]
    tables = {
        "students": students,
        "students_prior": students[:60] + [_make_student(rng) for _ in range(30)],
        "courses": [
            {"career_path_id": 0, "career_path_name": "All", "hours_to_complete": 20},
            {"career_path_id": 1, "career_path_name": None, "hours_to_complete": None},
            {
                "career_path_id": None,
                "career_path_name": "lost",
                "hours_to_complete": 1,
            },
        ],
        "student_jobs": [{"job_id": 2, "job_category": "Unknown"}, {}],
        "run_logs": [_make_log_line(rng, i) for i in range(400)],
        "teams": [_team(rng, i) for i in range(12)],
        "players": [_make_player(rng, i) for i in range(60)],
        "skater_games": [_record(rng, i) | _make_game(rng, SKATER) for i in range(400)],
        "goalie_games": [_record(rng, i) | _make_game(rng, GOALIE) for i in range(300)],
        "roster_responses": [_make_roster_response(rng, i) for i in range(30)],
        "gamelog_responses": [_make_game_log_response(rng, i) for i in range(90)],
        "documents": [{"doc_id": -i, "text": text} for i, text in enumerate(_TEXTS, 1)],
    }
    for name, rows in tables.items():
        if name != "documents":
            rows.extend(rng.choices(rows, k=len(rows) // 8 + 1))
        rng.shuffle(rows)
    return tables


def _make_student(rng: random.Random) -> dict:
    numeric_columns = (
        "job_id",
        "num_course_taken",
        "current_career_path_id",
        "time_spent_hrs",
    )
    return {
        "uuid": rng.choice([None, *range(-2, 90)]),
        "name": rng.choice(_NAMES),
        "dob": rng.choice([None, "", "1990-01-02", "1990-02-01", "1990-02-30"]),
        "sex": rng.choice([None, "F", "M"]),
        "contact_info": rng.choice(_CONTACTS),
        **{
            name: rng.choice(_NUMBERS if rng.random() < 0.93 else _INVALID_NUMBERS)
            for name in numeric_columns
        },
    }


def _make_log_line(rng: random.Random, index: int) -> dict:
    timestamp = datetime(2024, 3, 1, 2, 30) + timedelta(
        days=rng.randrange(25), seconds=rng.randrange(2)
    )
    level = rng.choice(["INFO"] * 5 + ["WARNING", "ERROR", "ERRORS"])
    line = f"{timestamp:%m/%d/%Y %H:%M:%S} - {level} - {rng.choice(_PREFIXES)}{rng.choice(_MESSAGES)}"
    line = line if rng.random() < 0.75 else rng.choice(_MALFORMED_LOG_LINES)
    return {"log_id": index % 3, "line_no": index * 1000 - 5000, "line": line}


def _record(rng: random.Random, record_id: int) -> dict:
    return {
        "record_id": record_id,
        "loaded_at": rng.choice(_LOAD_TIMESTAMPS),
        "season_id": rng.choice([1, 2]),
        "player_id": rng.randint(1, 7),
    }


def _team(rng: random.Random, record_id: int) -> dict:
    groups = [None, {"abbr": "N", "name": None}, {"abbr": "N", "name": "North"}]
    return _record(rng, record_id) | {
        "franchise_id": rng.choice([None, 1, 2, 3]),
        "abbr": rng.choice(["AAA", "BBB"]),
        "conference": rng.choice(groups),
        "division": rng.choice(groups),
    }


def _make_player_attributes(rng: random.Random) -> dict:
    return {
        "id": rng.randint(1, 6),
        "first_name": rng.choice([*_LOCALIZED_NAMES, None]),
        "last_name": rng.choice(_LOCALIZED_NAMES[:3]),
        "sweater_number": rng.choice([None, 9]),
        "position_code": rng.choice(["G", "G", "g", "C", None]),
        "height_in_centimeters": rng.choice([None, 180, 200]),
        "birth_date": rng.choice(
            [None, "2004-02-29", "2004-03-11", "2030-01-01", "2004-02-30"]
        ),
        "birth_country": rng.choice(["CAN", "can", " CAN", None]),
    }


def _make_player(rng: random.Random, record_id: int) -> dict:
    return (
        _record(rng, record_id)
        | _make_player_attributes(rng)
        | {"current_team": rng.choice(["AAA", "BBB"])}
    )


def _make_game(rng: random.Random, role) -> dict:
    return {stat: rng.choice(_COUNTS) for stat in (*role.stats, *role.newer_stats)} | {
        "game_id": rng.randint(1, 20),
        "game_date": rng.choice(_DATES if rng.random() < 0.85 else _INVALID_DATES),
        "team_abbrev": rng.choice(_TEAMS),
        "opponent_abbrev": rng.choice(_TEAMS),
        "home_road_flag": rng.choice(["H", "H", "R", "R", "h", None]),
        "toi": rng.choice(_DURATIONS),
        "decision": rng.choice(["W", "L", "O", "w", None]),
        "save_pctg": rng.choice([0.9, 1.0, None, float("nan")]),
    }


def _make_json_payload(rng: random.Random, fields: dict) -> dict:
    """Build a JSON payload, randomly omitting some fields. NaNs are dropped as invalid JSON."""
    serializable = {name: value for name, value in fields.items() if value == value}
    return {
        to_json_key(name): value
        for name, value in serializable.items()
        if rng.random() < 0.93
    }


def _make_response(rng: random.Random, response_id: int, payload: list | dict) -> dict:
    body = json.dumps(payload)
    run_at = rng.choice(_RUN_TIMESTAMPS)
    invalid_bodies = [
        None,
        "",
        "null",
        "<html>",
        "[]",
        "{}",
        body[:-1],
        body[: len(body) // 2],
    ]
    return {
        "response_id": response_id,
        "run_at": run_at,
        "fetched_at": run_at
        + timedelta(seconds=rng.choice([0, 299.5, 300, 600, 5000])),
        "season_id": rng.choice(["20242025"] * 6 + ["1"]),
        "http_status": rng.choice([200] * 9 + [None, 429, 500]),
        "body": body if rng.random() < 0.75 else rng.choice(invalid_bodies),
    }


def _make_roster_response(rng: random.Random, response_id: int) -> dict:
    def make_roster_entry() -> dict:
        name = rng.choice(
            [
                *_LOCALIZED_NAMES,
                None,
                "plain",
                "",
                '{"default": "no object"}',
                ' a,"b"\n',
            ]
        )
        return _make_json_payload(
            rng,
            _make_player_attributes(rng)
            | {"id": rng.randint(1, 12), "first_name": name},
        )

    groups = rng.sample(["forwards", "defensemen", "goalies"], rng.randint(1, 3))
    payload = {
        group: rng.choice([None, [], [make_roster_entry(), None, make_roster_entry()]])
        for group in groups
    }
    return _make_response(rng, response_id, payload) | {
        "team_abbr": rng.choice(["AAA", "BBB", "CCC"])
    }


def _make_game_log_response(rng: random.Random, response_id: int) -> dict:
    extra_fields = {
        "mixed": rng.choice([1, "1"]),
        "whole": rng.choice([2, 2.0]),
        "flag": True,
    }
    games = [
        _make_json_payload(
            rng, _make_game(rng, SKATER) | _make_game(rng, GOALIE) | extra_fields
        )
        for _ in range(4)
    ]
    request_params = {
        "player_id": str(rng.randint(1, 12)),
        "game_type": rng.choice([2, 2, 2, 3]),
    }
    return (
        _make_response(rng, response_id, games + rng.choice([[], games[:1], [None]]))
        | request_params
    )
