"""Brute-force DuckDB reference queries for validating results on small datasets."""

# Connected components CTE: label each of ``nodes`` with the minimum node reachable via the bidirectional ``links``.
_COMPONENTS = """
reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION SELECT reach.node, links.other FROM reach JOIN links ON links.node = reach.other),
components AS (SELECT node, min(other) AS component_id FROM reach GROUP BY node)"""

_FINITE = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"

NEAR_DUPLICATE_DOCUMENTS = rf"""WITH RECURSIVE
texts AS (
    SELECT doc_id AS node, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT node, concat_ws(' ', unnest(words[:greatest(len(words) - 1, 1)]), unnest(words[2:])) AS shingle
    FROM texts),
nodes AS (SELECT node, count(shingle) AS size FROM texts LEFT JOIN shingles USING (node) GROUP BY node),
links AS (
    SELECT pair.node, pair.other
    FROM (SELECT a.node, b.node AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL) pair
    JOIN nodes one ON one.node = pair.node JOIN nodes two ON two.node = pair.other
    WHERE 100 * common >= 80 * (one.size + two.size - common)),
{_COMPONENTS}
SELECT node AS doc_id, size AS n_shingles, component_id, node = component_id AS kept
FROM nodes JOIN components USING (node)"""

NEAREST_VECTORS = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE {_FINITE}),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""

NEAR_DUPLICATE_EMBEDDINGS = f"""WITH RECURSIVE
nodes AS (SELECT vec_id AS node FROM embeddings),
vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE {_FINITE} AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.vec_id AS node, b.vec_id AS other FROM vectors a JOIN vectors b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98),
{_COMPONENTS}
SELECT node AS vec_id, count(other) AS n_links, component_id, node = component_id AS kept
FROM components LEFT JOIN links USING (node) GROUP BY ALL"""

_A_TO_Z_LOWERED = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_TERM = rf"""unnest(regexp_extract_all(
    translate(text, {_A_TO_Z_LOWERED}), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"""

RANKED_DOCUMENTS = f"""
WITH counts AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERM} FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY doc_id),
corpus AS (SELECT count(*) AS documents, sum(n) AS total_length FROM lengths),
norms AS (SELECT doc_id, 75 + 25 * n * documents // total_length AS m FROM lengths, corpus),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term, documents),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERM} FROM benchmark)
    JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20"""

DEDUPLICATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_A_TO_Z_LOWERED}) AS key
    FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (SELECT *, coalesce(doc_id = keeper, true) AS stays FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""
