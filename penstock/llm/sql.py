"""DuckDB SQL reference implementations of the predefined queries that have exact results.

The statements are brute force and assume unique, non-null ids. Tests compare the Spark results against them.
"""

EMBEDDING_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), measured AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_distance(q.vector, v.vector) AS score
    FROM usable q JOIN usable v ON len(q.vector) = len(v.vector) AND q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank, vec_id, score
FROM measured
QUALIFY rank <= 10
"""

REPEATED_PASSAGES_SQL = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents
), windows AS (
    SELECT doc_id, start, bytes[start + 1 : start + 50] AS content
    FROM (SELECT doc_id, bytes, unnest(range(n_bytes - 49)) AS start FROM texts)
), repeated AS (
    SELECT doc_id, start FROM windows
    JOIN (SELECT content, min(doc_id) AS first_id FROM windows GROUP BY content) USING (content)
    WHERE doc_id > first_id
), gaps AS (
    SELECT doc_id, lag(start + 50) OVER (PARTITION BY doc_id ORDER BY start) AS covered, start
    FROM (FROM repeated UNION ALL SELECT doc_id, n_bytes FROM texts)
), kept AS (
    SELECT doc_id, n_bytes,
        count(*) FILTER (start < n_bytes) AS n_spans,
        unhex(string_agg(hex(bytes[coalesce(covered, 0) + 1 : start]), '' ORDER BY start)) AS rest
    FROM gaps JOIN texts USING (doc_id)
    WHERE covered IS NULL OR covered < start
    GROUP BY doc_id, n_bytes
)
SELECT doc_id, n_bytes, n_bytes - octet_length(rest) AS n_removed, n_spans, sha256(rest) AS kept_sha256 FROM kept
"""

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), grams AS (
    SELECT DISTINCT doc_id, gram FROM (
        SELECT doc_id, n_words, place,
            string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS gram
        FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM texts)
    )
    WHERE place >= least(n_words, 5)
    UNION ALL SELECT doc_id, '' FROM texts WHERE len(words) = 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_grams FROM grams
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (gram)
    GROUP BY a.doc_id, b.doc_id, a.n_grams, b.n_grams
    HAVING 5 * count(*) >= 4 * (a.n_grams + b.n_grams - count(*))
), connected AS (
    SELECT doc_id, other FROM links
    UNION SELECT connected.doc_id, links.other FROM connected JOIN links ON links.doc_id = connected.other
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(other) AS class_id FROM connected GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""

RULE_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    QUALIFY place >= 8
), repeated AS (
    SELECT doc_id, count(DISTINCT place - back) AS n_covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1), range(8) AS steps(back)
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed
        AND 100 * n_dup_lines <= 30 * len(lines)
        AND 100 * n_symbols <= 20 * n_words
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 2 * len(regexp_extract_all(body, '[\p{L}\p{M}]')) >= word_chars
        AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars AS kept
FROM texts LEFT JOIN repeated USING (doc_id)
"""
