"""DuckDB reference queries for testing the jobs expressible in SQL, using all-pairs comparison."""

_WORDS_CTE = r"""
    words AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )
"""

_COMPONENTS_CTE = """
    reach AS (
        SELECT id, id AS other FROM items
        UNION
        SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
    ),
    classes AS (
        SELECT id, min(other) AS component_id,
            (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links
        FROM reach GROUP BY id
    )
"""

NEAR_DUPLICATE_TEXTS = f"""
    WITH RECURSIVE {_WORDS_CTE},
    shingles AS (
        SELECT DISTINCT doc_id AS id, unnest(list_transform(
            range(1, greatest(len(words) - 3, 2)), lambda n: array_to_string(words[n:n + 4], ' ')
        )) AS shingle
        FROM words WHERE len(words) > 0
    ),
    items AS (
        SELECT doc_id AS id, count(DISTINCT shingle) AS n_shingles
        FROM documents LEFT JOIN shingles ON id = doc_id GROUP BY doc_id
    ),
    shared AS (
        SELECT a.id, b.id AS other, count(*) AS n
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id != b.id GROUP BY ALL
    ),
    links AS (
        SELECT shared.id, other FROM shared JOIN items a USING (id) JOIN items b ON b.id = other
        WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
    ),
    {_COMPONENTS_CTE}
    SELECT id AS doc_id, n_shingles, component_id, n_links FROM items JOIN classes USING (id)
"""

NEAR_DUPLICATE_VECTORS = f"""
    WITH RECURSIVE
    items AS (SELECT DISTINCT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
    usable AS MATERIALIZED (
        FROM items
        WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
            AND len(list_filter(v, lambda x: x != 0)) > 0
    ),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other FROM usable a, usable b
        WHERE a.id != b.id AND list_cosine_similarity(a.v, b.v) >= 0.95
    ),
    {_COMPONENTS_CTE}
    SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM classes
"""

SIMILAR_DOCUMENTS = f"""
    WITH {_WORDS_CTE},
    corpus AS (SELECT count(*) AS documents, avg(len(words)) AS mean_length FROM words),
    postings AS (
        SELECT doc_id, length, term, count(*) AS frequency,
            count(*) OVER (PARTITION BY term) AS holders
        FROM (SELECT doc_id, len(words) AS length, unnest(words) AS term FROM words)
        GROUP BY doc_id, length, term
    ),
    weights AS (
        SELECT doc_id, term, round(
            2 ** 30 * ln(1 + (documents - holders + 0.5) / (holders + 0.5)) * frequency * 2.2
                / (frequency + 1.2 * (0.25 + 0.75 * length / mean_length))
        ) / 2 ** 30 AS weight
        FROM postings, corpus
    ),
    scores AS (
        SELECT asked.doc_id AS query_id, weights.doc_id, sum(weight) AS score
        FROM postings asked JOIN weights USING (term) WHERE asked.doc_id % 20 = 0 GROUP BY ALL
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank,
        doc_id, score
    FROM scores QUALIFY rank <= 10
"""
