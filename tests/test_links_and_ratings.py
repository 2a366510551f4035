"""Test connected components, fuzzy matching, record linkage and ratings against brute force."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.operators.graph import connected_components, link_by_shared_columns
from millrace.operators.similarity import find_pairs_within_one_edit
from millrace.plans.hockey.teams import team_strength_ratings
from millrace.plans.hockey.teams_sql import GAME_MARGINS
from millrace.plans.subscribers.identity import learned_subscriber_linkage
from millrace.session import session_settings
from tests.support import assert_rows_equal, run_sql, write_tables


def test_connected_components_merges_long_chain_across_tasks(spark, table):
    chain = random.Random(3).sample(range(-500, 500), 300)
    edges = [*zip(chain, chain[1:]), (900, 901), (901, 900), (902, 902)]
    nodes = table("id bigint", *[[node] for node in [*chain, 900, 901, 902, 903]])
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        components = connected_components(
            nodes, table("a bigint, b bigint", *edges), links_per_chunk=2
        )
    non_chain_rows = [(900, 900, 2), (901, 900, 2), (902, 902, 1), (903, 903, 1)]
    assert_rows_equal(
        components, [(node, min(chain), 300) for node in chain] + non_chain_rows
    )


def test_value_shared_by_all_rows_creates_one_edge_per_row(spark):
    df = spark.range(5000).withColumn("email", F.lit("same"))
    assert link_by_shared_columns(df, "id", ["email"]).count() == 5000


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (char_a != char_b),
                )
            )
    return costs[-1]


def test_finds_all_pairs_within_one_edit(table):
    rng = random.Random(4)
    short_texts = [
        "".join(chars) for size in range(4) for chars in product("aé🌿", repeat=size)
    ]
    long_text = "".join(rng.choices("abc", k=129))
    variants = [
        long_text[:n] + replacement + long_text[n + 1 :]
        for n in (0, 64, 128)
        for replacement in ("", "x", "xy")
    ]
    texts = [*short_texts, long_text, *variants, *["aé"] * 12]
    rows = [(rng.randrange(80), rng.choice("ppq"), text) for text in texts * 2]

    distances = {(a, b): edit_distance(a, b) for a in set(texts) for b in set(texts)}
    expected = {}
    for (id_a, block_a, text_a), (id_b, block_b, text_b) in combinations(
        sorted(rows), 2
    ):
        if id_a != id_b and block_a == block_b and distances[text_a, text_b] <= 1:
            expected[id_a, id_b] = min(
                expected.get((id_a, id_b), 1), distances[text_a, text_b]
            )

    rows_with_nulls = [
        (None, "p", "a"),
        (90, None, "a"),
        (91, None, "a"),
        (92, "p", None),
    ]
    df = table("id bigint, b string, t string", *rows, *rows_with_nulls)
    actual = find_pairs_within_one_edit(df, "id", "b", "t", ids_per_tile=3)
    assert_rows_equal(
        actual, [(*pair, distance) for pair, distance in expected.items()]
    )


def test_team_ratings_match_linear_system_solution(spark, odd_dir):
    _, games = run_sql(odd_dir, GAME_MARGINS)
    teams = sorted({(season, team) for season, team, *_ in games})
    matrix = 5 * np.eye(len(teams))
    margins = np.zeros(len(teams))
    for season, team, opponent, margin in games:
        team_index = teams.index((season, team))
        matrix[team_index, team_index] += 1
        matrix[team_index, teams.index((season, opponent))] -= 1
        margins[team_index] += margin

    actual = sorted(team_strength_ratings(spark, odd_dir).collect())
    assert [row[:2] for row in actual] == teams
    assert [row.games for row in actual] == list(matrix.diagonal() - 5)
    assert [row.goal_margin for row in actual] == list(margins)
    expected_ratings = np.linalg.solve(matrix, 500 + margins)
    assert [row.rating for row in actual] == pytest.approx(expected_ratings, abs=1e-7)


def generate_synthetic_accounts(
    rng: random.Random,
) -> tuple[list[dict], dict[int, int]]:
    """Return accounts and their ground-truth person IDs. All people and addresses are synthetic."""

    def make_word() -> str:
        return "".join(
            rng.choice("bdgklmnprst") + rng.choice("aeiou") for _ in range(3)
        )

    accounts, person_by_account = [], {}

    def add_account(
        person_id: int, name: str, dob: str | None, email: str, address: str
    ) -> None:
        contact = f'{{"email": "{email}", "mailing_address": "{address}"}}'
        person_by_account[len(accounts)] = person_id
        accounts.append(
            {"uuid": len(accounts), "name": name, "dob": dob, "contact_info": contact}
        )

    for person_id in range(1500):
        first_name = make_word()
        last_name = make_word()
        street = f"{rng.randrange(99)} {make_word()} Road"
        year = rng.randint(1950, 2005)
        month = rng.randint(1, 12)
        day = rng.randint(1, 12)
        name, dob, email = (
            f"{first_name} {last_name}",
            f"{year}-{month}-{day}",
            f"{make_word()}{person_id}@a.example",
        )
        if person_id % 10 == 9:
            dob, email = "1900-01-01", "nobody@a.example"
        add_account(person_id, name, dob, email, f"{street}, Oak")
        if person_id % 10 == 0:
            alternate_email = email.replace("@a", "+new@b")
            add_account(
                person_id,
                f"{last_name} {first_name}a",
                f"{year}-{day}-{month}",
                alternate_email,
                f"{street}, Elm",
            )
        elif person_id % 10 == 1:
            add_account(
                person_id,
                name.upper(),
                dob,
                f"{make_word()}@c.example",
                f"1 {make_word()} Way",
            )
        elif person_id % 10 == 2:
            add_account(person_id, name, None, email, f"{street}, Oak")
        elif person_id % 10 == 3:
            add_account(
                -person_id,
                f"{make_word()} {last_name}",
                "1944-5-25",
                f"{make_word()}@a.example",
                f"{street}, Oak",
            )
    return accounts, person_by_account


def test_linkage_matches_same_person_but_not_housemates_or_shared_placeholders(
    spark, tmp_path
):
    accounts, person_by_account = generate_synthetic_accounts(random.Random(5))
    data_dir = write_tables(
        tmp_path, students=[*accounts, *accounts[:50], {"name": "no id"}]
    )
    predicted = {
        row.uuid: row.person_id
        for row in learned_subscriber_linkage(spark, data_dir).collect()
    }

    def get_linked_pairs(person_ids: dict[int, int]) -> set[tuple[int, int]]:
        return {
            (a, b)
            for a, b in combinations(sorted(person_ids), 2)
            if person_ids[a] == person_ids[b]
        }

    assert predicted.keys() == person_by_account.keys()
    predicted_pairs = get_linked_pairs(predicted)
    true_pairs = get_linked_pairs(person_by_account)
    assert len(predicted_pairs & true_pairs) >= 0.98 * max(
        len(predicted_pairs), len(true_pairs)
    )


def test_linkage_returns_one_row_per_account_on_edge_case_data(
    spark, odd_dir, empty_dir
):
    linkage = learned_subscriber_linkage(spark, odd_dir)
    _, accounts = run_sql(
        odd_dir, "SELECT DISTINCT uuid FROM students WHERE uuid IS NOT NULL"
    )
    valid = linkage.filter("person_id <= uuid AND match_probability BETWEEN 0 AND 1")
    assert_rows_equal(valid.select("uuid"), accounts)
    assert learned_subscriber_linkage(spark, empty_dir).isEmpty()


def test_linkage_resolves_each_large_account_cluster_to_one_person(spark, tmp_path):
    # All personal data here is synthetic.
    accounts, person_by_account = generate_synthetic_accounts(random.Random(5))
    for person_id, num_accounts, vary_address in (
        (10_000, 40, False),
        (20_000, 4000, False),
        (30_000, 60, True),
    ):
        for offset in range(num_accounts):
            address = f"{person_id + offset * vary_address} Long Road, Oak"
            contact = (
                f'{{"email": "p{person_id}@a.example", "mailing_address": "{address}"}}'
            )
            name = f"Many {'BLR'[person_id // 10_000 - 1]}ox"
            dob = f"193{person_id // 10_000}-1-2"
            accounts.append(
                {
                    "uuid": person_id + offset,
                    "name": name,
                    "dob": dob,
                    "contact_info": contact,
                }
            )
    rows = learned_subscriber_linkage(
        spark, write_tables(tmp_path, students=accounts)
    ).collect()
    large_clusters = {
        (row.person_id, row.accounts)
        for row in rows
        if row.uuid not in person_by_account
    }
    assert large_clusters == {(10_000, 40), (20_000, 4000), (30_000, 60)}
    placeholder_uuids = {
        account["uuid"] for account in accounts if account["dob"] == "1900-01-01"
    }
    assert all(row.accounts == 1 for row in rows if row.uuid in placeholder_uuids)
