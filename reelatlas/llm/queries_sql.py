"""Brute-force DuckDB reference queries that define the expected results of the corpus jobs."""

_FOLD_CASE = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_LETTERS_AND_DIGITS = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

MINHASH_DUPLICATES = f"""
WITH RECURSIVE words AS (SELECT doc_id, regexp_extract_all({_FOLD_CASE.format("text")}, {_WORD}) AS w FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(w[i:i + 1], ' ') FOR i IN range(1, greatest(len(w), 2))]) AS shingles
    FROM words WHERE len(w) > 0
),
posted AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst FROM posted a JOIN posted b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (SELECT src, dst FROM links UNION SELECT r.src, l.dst FROM reached r JOIN links l ON r.dst = l.src)
SELECT doc_id, coalesce(len(shingles), 0) AS n_shingles, coalesce(lowest, doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents LEFT JOIN sets USING (doc_id)
LEFT JOIN (SELECT src, min(dst) AS lowest FROM reached GROUP BY src) ON src = doc_id
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
pairs AS MATERIALIZED (
    SELECT a.vec_id AS src, b.vec_id AS dst, list_cosine_similarity(a.v, b.v) AS cosine
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v) AND a.vec_id != b.vec_id
),
links AS (SELECT src, dst FROM pairs WHERE cosine >= 0.93),
reached AS (SELECT src, dst FROM links UNION SELECT r.src, l.dst FROM reached r JOIN links l ON r.dst = l.src)
SELECT vec_id, coalesce(n, 0) AS n_links, coalesce(lowest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings
LEFT JOIN (SELECT src AS vec_id, count(*) AS n FROM links GROUP BY src) USING (vec_id)
LEFT JOIN (SELECT src AS vec_id, min(dst) AS lowest FROM reached GROUP BY src) USING (vec_id)
"""

REPEATED_PASSAGES = f"""
WITH words AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS w FROM documents),
placed AS (SELECT doc_id, generate_subscripts(w, 1) AS place, unnest(w) AS word FROM words),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
later AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
"""

REPEATED_LINES = f"""
WITH split AS (SELECT doc_id, text, string_split(text, chr(10)) AS lines FROM documents),
placed AS (SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM split),
filled AS (
    SELECT doc_id, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM placed WHERE bare != ''
),
following AS (
    SELECT doc_id, place, list(place) OVER ahead AS places, list(bare) OVER ahead AS bare_lines FROM filled
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
runs AS (
    SELECT doc_id, place, places[n] AS last_place, array_to_string(bare_lines[1:n], chr(10)) AS run,
        n = 3 OR len(regexp_extract_all(run, {_WORD})) >= 8 AS is_long
    FROM following, range(1, 4) AS lengths(n) WHERE n <= len(places)
),
common AS (SELECT bare FROM filled GROUP BY bare HAVING count(DISTINCT doc_id) >= 20),
later AS (
    SELECT * FROM runs WHERE is_long OR run IN (SELECT bare FROM common)
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
),
removed AS (SELECT doc_id, unnest(range(place, last_place + 1)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(line, chr(10) ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(len(lines), 0) AS n_lines, n_lines - coalesce(n, 0) AS n_removed_lines,
    CASE WHEN text IS NOT NULL THEN coalesce(kept_text, '') END AS text
FROM split LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_OVERLAP = f"""
WITH words AS (
    SELECT doc_id, regexp_extract_all({_FOLD_CASE.format("text")}, {_LETTERS_AND_DIGITS}) AS w FROM documents
),
items AS (
    SELECT item_id, regexp_extract_all({_FOLD_CASE.format("text")}, {_LETTERS_AND_DIGITS}) AS w, least(len(w), 13) AS n
    FROM benchmark WHERE len(w) > 0
),
patterns AS (SELECT item_id, n, unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS pattern FROM items),
placed AS (SELECT doc_id, generate_subscripts(w, 1) AS place, unnest(w) AS word FROM words),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM placed
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS place
    FROM windows JOIN patterns ON word = pattern[1] AND ahead[1:n] = pattern
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM words LEFT JOIN found USING (doc_id)
"""
