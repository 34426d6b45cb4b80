"""What some of the queries return, stated once more as plain DuckDB SQL over ``documents``. The tests compare the two.

The statements work by brute force, and take ``doc_id`` to be unique.
"""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT doc_id, source, digest, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        regexp_extract_all(
            regexp_replace(regexp_replace(lower(line), '[0-9]', '0', 'g'), '[[:punct:]]', '', 'g'), '[^\x20\x09-\x0D]+'
        ) AS normal
    FROM (SELECT doc_id, source, md5(text) AS digest, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE line_words > 0
), per_document AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (boilerplate) AS removed_lines,
        sum(line_words) FILTER (boilerplate) AS removed_words
    FROM (
        SELECT *, count(DISTINCT digest) OVER (PARTITION BY source, normal)
            > greatest(4, 0.001 * count(DISTINCT digest) OVER (PARTITION BY source)) AS boilerplate
        FROM lines
    )
    GROUP BY doc_id
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING) AS gram
    FROM words
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(gram) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(duplicates, 0) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND 100 * (n_words - coalesce(removed_words, 0)) >= greatest(2000, 30 * n_words) AS kept,
    coalesce(removed_lines, 0) AS n_removed_lines,
    coalesce(removed_words, 0)::BIGINT AS n_removed_words
FROM texts LEFT JOIN per_document USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 3 FOLLOWING) AS shingle
    FROM words QUALIFY len(shingle) = 4 OR place = 1
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

WORDS_WITHOUT_REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS gram
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY gram ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place, true AS gone FROM repeated
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
"""
