"""DuckDB reference queries over `documents` for jobs with exact results. Used only by tests."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_WORD_POSITIONS_SQL = (
    "SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs"
)


def _ngrams_sql(ngram_size: int) -> str:
    ngram_expr = " || ' ' || ".join(
        f"lead(word, {offset}) OVER in_order" for offset in range(ngram_size)
    )
    return f"""
    SELECT doc_id, place AS start, {ngram_expr} AS run FROM ({_WORD_POSITIONS_SQL})
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place) QUALIFY run IS NOT NULL
    """


DOCUMENT_STATISTICS = rf"""
WITH docs AS (SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT doc_id, start FROM ({_ngrams_sql(8)}) QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS words
    FROM windows, unnest(range(start, start + 8)) AS places(place) GROUP BY doc_id
),
counted AS (
    SELECT doc_id, len(docs.words) AS n_words, body, coalesce(repeats.words, 0) AS n_repeat_words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM docs LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM counted
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, {_WORDS_SQL} AS words
    FROM (SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
          FROM documents)
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([concat_ws(' ', words[i], words[i + 1]) FOR i IN range(1, greatest(len(words), 2))])
        AS shingle
    FROM docs WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

PASSAGE_REMOVALS = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
repeated AS (
    SELECT doc_id, start FROM ({_ngrams_sql(50)}) QUALIFY min(doc_id) OVER (PARTITION BY run) < doc_id
),
covered AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM ({_WORD_POSITIONS_SQL}) ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""
