"""Brute-force DuckDB SQL equivalents of the deterministic entity resolution jobs."""

from millrace.plans.subscribers.mart_sql import CONTACT

DUPLICATE_IDENTITIES = f"""
SELECT name, dob, {CONTACT} ->> 'email' AS email, count(*) AS row_count, count(*) - 1 AS duplicates,
    count(DISTINCT uuid) AS uuid_count, min(uuid) AS first_uuid
FROM students GROUP BY 1, 2, 3 HAVING count(*) > 1"""

# DuckDB's levenshtein counts bytes, so test for a single edit at each code point instead.
NEAR_DUPLICATE_SUBSCRIBERS = """
WITH named AS (SELECT DISTINCT uuid, dob, nullif(lower(trim(name, ' ')), '') AS name FROM students),
tries AS (
    SELECT a.uuid AS a, b.uuid AS b, a.name AS longer, b.name AS other,
        length(a.name) - length(b.name) AS extra, unnest(range(length(a.name))) AS place
    FROM named a JOIN named b ON a.dob = b.dob AND a.uuid <> b.uuid
    WHERE length(a.name) - length(b.name) IN (0, 1))
SELECT least(a, b) AS uuid_a, greatest(a, b) AS uuid_b,
    min((longer <> other)::BIGINT) AS name_distance
FROM tries
WHERE left(longer, place) = left(other, place)
    AND substr(longer, place + 2) = substr(other, place + 2 - extra)
GROUP BY 1, 2"""

SUBSCRIBER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE accounts AS (
    SELECT DISTINCT uuid, nullif(lower(trim({CONTACT} ->> 'email', ' ')), '') AS email,
        nullif(lower(trim(name, ' ')), '') AS name, nullif(dob, '') AS dob
    FROM students WHERE uuid IS NOT NULL),
links AS MATERIALIZED (
    SELECT a.uuid AS a, b.uuid AS b FROM accounts a JOIN accounts b USING (email)
    UNION SELECT a.uuid, b.uuid FROM accounts a JOIN accounts b USING (name, dob)),
reach AS (
    SELECT uuid, uuid AS other FROM accounts
    UNION SELECT uuid, b FROM reach JOIN links ON other = a)
SELECT uuid, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reach
    GROUP BY 1"""
