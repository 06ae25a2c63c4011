"""Reference SQL (DuckDB dialect) for the corpus queries, used by the tests."""

CORPUS_VOCABULARY_SQL = r"""
WITH toks AS (
    SELECT doc_id, unnest(regexp_split_to_array(coalesce(text, ''), '[ \t\n\r\f\v]+')) AS term FROM posts
)
SELECT term, count(*) AS occurrences, count(DISTINCT doc_id) AS docs FROM toks WHERE term <> '' GROUP BY term"""

INFER_TEXT_SPLIT_SQL = """
SELECT req_id, CAST(generate_subscripts(s, 1) - 1 AS INTEGER) AS position, unnest(s) AS text
FROM (SELECT req_id, string_split(payload, '@#@') AS s FROM infer_requests)"""
