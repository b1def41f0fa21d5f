"""Brute-force DuckDB reference SQL for the corpus queries, or for their exactly computable parts."""

_WORDS_EXPR = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+')"""

_COMPONENTS_CTE = """reached AS (
    SELECT id, id AS other FROM nodes
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
), components AS (
    SELECT id, min(other) AS component_id,
        (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
    FROM reached GROUP BY id
)"""

SIMILAR_DOCUMENTS = f"""WITH RECURSIVE nodes AS (
    SELECT doc_id AS id, list_distinct([
        array_to_string(words[i:i + 2], ' ')
        FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]) AS shingles
    FROM (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents)
), held AS (
    SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes
), links AS (
    SELECT a.id, b.id AS other FROM held a JOIN held b ON a.shingle = b.shingle AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), {_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, n_links
FROM nodes JOIN components USING (id)"""

DUPLICATE_EMBEDDINGS = f"""WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    FROM nodes WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
        AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.id <> b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
), {_COMPONENTS_CTE}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM components"""

WORD_COUNT_SCORES = f"""WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_EXPR}, ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""
