"""Brute-force DuckDB reference queries for validating the corpus queries that have exact results."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_CASE = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+')"
_NGRAM_STARTS = "range(1, len(words) - size + 2)"
_NGRAMS = f"list_transform({_NGRAM_STARTS}, lambda start: array_to_string(words[start:start + size - 1], ' '))"

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents
), items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item_id, {_ALPHANUMERIC_TOKENS} AS words, least(len(words), 10) AS size
    FROM benchmark
), windows AS (
    SELECT item_id, size, unnest({_NGRAMS}) AS run FROM items WHERE size > 0
), sized AS (
    SELECT place, words, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM texts
), runs AS (
    SELECT place, unnest({_NGRAM_STARTS}) AS first_word, unnest({_NGRAMS}) AS run FROM sized
), hits AS (
    SELECT place, item_id, unnest(range(first_word, first_word + size)) AS word FROM runs JOIN windows USING (run)
), leaks AS (
    SELECT place, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids FROM hits GROUP BY place
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN leaks USING (place)
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WHITESPACE_TOKENS} AS words, least(len(words), 4) AS size FROM documents
), sets AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, if(size > 0, list_distinct({_NGRAMS}), []) AS shingles FROM texts
), held AS (
    SELECT place, len(shingles) AS n_shingles, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.place, other.place AS other
    FROM held AS one JOIN held AS other USING (shingle)
    GROUP BY one.place, other.place, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
), reached AS (
    SELECT place, place AS origin, doc_id AS origin_id FROM sets
    UNION
    SELECT other, origin, origin_id FROM reached JOIN links USING (place)
), components AS (
    SELECT place, min(origin_id) AS component_id, count(*) AS component_size FROM reached GROUP BY place
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, component_size FROM sets JOIN components USING (place)
"""

REPEATED_BYTES = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, coalesce(doc_id, 9223372036854775807) AS seniority,
        coalesce(strlen(text), 0) AS n_bytes, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes
    FROM documents
), bytes AS (
    SELECT place, seniority, unnest(range(n_bytes)) AS position, unnest(bytes) AS byte FROM texts
), windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY place ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS ahead
    FROM bytes
), starts AS (
    SELECT *, len(ahead) = 100 AND seniority > min(seniority) OVER (PARTITION BY ahead) AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY place ORDER BY position ROWS 49 PRECEDING) AS removed FROM starts
), edges AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY place ORDER BY position) AS opens FROM covered
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY position) FILTER (NOT removed), ''))) AS kept_sha256
FROM (SELECT place, doc_id, n_bytes FROM texts) LEFT JOIN edges USING (place)
GROUP BY place, doc_id, n_bytes
"""

BENCHMARK_SEARCH = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, {_ALPHANUMERIC_TOKENS} AS terms FROM documents
), corpus AS (
    SELECT count(*) AS n_documents, sum(len(terms)) AS n_terms FROM texts WHERE len(terms) > 0
), postings AS MATERIALIZED (
    SELECT place, doc_id, length, term, count(*) AS frequency
    FROM (SELECT place, doc_id, len(terms) AS length, unnest(terms) AS term FROM texts) GROUP BY ALL
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, n_documents
), asked AS (
    SELECT DISTINCT item_id, unnest({_ALPHANUMERIC_TOKENS}) AS term FROM benchmark
), scores AS (
    SELECT item_id, doc_id, sum(
        weight * (1000000000 * frequency // (1000 * frequency + 20 * (50 + 50 * length * n_documents // n_terms)))
    )::BIGINT AS score
    FROM asked JOIN postings USING (term) JOIN weights USING (term), corpus
    GROUP BY item_id, place, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
