"""Brute-force DuckDB SQL reference implementations used to test four of the corpus jobs."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""

SUBSTRING_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), owners AS (
    SELECT run, min(doc_id) AS owner FROM windows GROUP BY run
), judged AS (
    SELECT doc_id, place, word, bool_or(coalesce(owner < doc_id, false))
           OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM windows LEFT JOIN owners USING (run)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

_LOWER_CASE = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

JACCARD_CLASSES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
           unnest(words) AS word
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= 80 * (a.n_shingles + b.n_shingles - overlap)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark
), windows AS (
    SELECT item_id, words[place:place + 9] AS run
    FROM items, unnest(range(1, greatest(len(words) - 8, 2))) AS places(place)
    WHERE len(words) > 0
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM words
), stretches AS (
    SELECT doc_id, place, next_words[1:width] AS run
    FROM ahead, (SELECT DISTINCT len(run) AS width FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(run))) AS hit
    FROM stretches JOIN windows USING (run)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
