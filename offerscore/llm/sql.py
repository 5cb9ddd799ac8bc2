"""Brute-force DuckDB reference queries for the corpus reports that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
marked AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM marked
"""

DEDUPLICATED_PASSAGES = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS.format("text")} AS words FROM documents),
words AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT doc, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN judged USING (doc) GROUP BY doc, doc_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS.format(_ASCII_LOWER.format("text"))} AS words FROM documents),
words AS (SELECT doc, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc,
           string_agg(word, ' ') OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM words QUALIFY place <= greatest(n_words - 3, 1)),
sizes AS (SELECT doc, doc_id, count(run) AS n_shingles FROM docs LEFT JOIN shingles USING (doc) GROUP BY ALL),
pairs AS (
    SELECT a.doc AS one, b.doc AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (run) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM pairs JOIN sizes a ON a.doc = one JOIN sizes b ON b.doc = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, other FROM reach JOIN links ON one = reached),
components AS (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
SELECT doc_id, n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sizes LEFT JOIN components USING (doc_id)
"""
