"""DuckDB SQL equivalents of the vocabulary jobs."""

WORDS = r"""(
    SELECT doc_id, lower(token) AS word FROM (
        SELECT doc_id, unnest(regexp_split_to_array(text, '[\t-\r\x1c-\x1f\x85\p{Z}]+')) AS token
        FROM documents)
    WHERE regexp_full_match(token, '[A-Za-z]+'))"""

BUILD_VOCABULARY = f"""
SELECT word, length(word) AS word_length, row_number() OVER (ORDER BY length(word), word) AS line_no
FROM {WORDS} GROUP BY word"""

WORDS_OF_LENGTH = f"""
SELECT upper(word) AS word, count(*) AS occurrences, count(DISTINCT doc_id) AS document_count
FROM {WORDS} WHERE length(word) = 5 GROUP BY 1"""

EXPORT_WORDS_OF_LENGTH = f"SELECT word FROM ({WORDS_OF_LENGTH})"

WORD_FREQUENCIES = f"SELECT word, count(*) AS occurrences FROM {WORDS} GROUP BY word"

EXACT_VOCABULARY_SIZE = f"""
SELECT length(word) AS word_length, count(*) AS tokens, count(DISTINCT word) AS word_estimate
FROM {WORDS} GROUP BY 1"""
