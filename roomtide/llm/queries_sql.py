"""Brute-force DuckDB reference queries for some of the corpus jobs, intended for small tables."""

# Connected components. Requires ``ids (id)`` and ``links (a, b)`` with edges in both directions.
_COMPONENTS = """
reached (id, other) AS (
    SELECT id, id FROM ids UNION SELECT id, b FROM reached JOIN links ON other = a),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

DEDUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id AS id, label, embedding::DOUBLE[] AS vector
    FROM embeddings),
usable AS MATERIALIZED (
    FROM numbered
    WHERE id IS NOT NULL AND len(list_filter(vector, lambda x: x <> 0)) > 0
        AND len(list_filter(vector, lambda x: isfinite(x))) = len(vector)),
links AS (
    SELECT one.row_no, one.id AS a, other.id AS b
    FROM usable one JOIN usable other ON one.label = other.label AND one.row_no <> other.row_no
    WHERE CASE WHEN len(one.vector) = len(other.vector)
        THEN list_cosine_similarity(one.vector, other.vector) >= 0.98 END),
ids AS (SELECT id FROM numbered),{_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.row_no = numbered.row_no) AS n_links,
    component_id, id IS NOT DISTINCT FROM component_id AS kept
FROM numbered LEFT JOIN components USING (id)"""

DEDUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id AS id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT row_no, id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM numbered),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, id, concat_ws(
        ' ', word, lead(word) OVER later, lead(word, 2) OVER later, lead(word, 3) OVER later
    ) AS shingle
    FROM placed WINDOW later AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles),
links AS (
    SELECT one.id AS a, other.id AS b
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.row_no, other.row_no, a, b, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
ids AS (SELECT id FROM numbered),{_COMPONENTS}
SELECT id AS doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.row_no = numbered.row_no) AS n_shingles,
    component_id, id IS NOT DISTINCT FROM component_id AS kept
FROM numbered LEFT JOIN components USING (id)"""

ARCHIVE_PAGES = """
WITH described AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(
        range(1, 160, 5),
        lambda start: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[substr(bits, start, 5)::BIT::INT + 1]
    ), '') AS payload_digest,
    if(page_id IS DISTINCT FROM response_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', response_id, NULL) AS refers_to
FROM described"""

FIND_RELATED_DOCUMENTS = r"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS terms
    FROM documents WHERE doc_id IS NOT NULL),
measured AS (
    SELECT *, len(terms) / avg(len(terms)) OVER () AS relative_length, count(*) OVER () AS docs
    FROM numbered),
postings AS (
    SELECT row_no, doc_id, relative_length, docs, term, count(*) AS frequency
    FROM (SELECT * EXCLUDE (terms), unnest(terms) AS term FROM measured) GROUP BY ALL),
weighed AS (
    SELECT row_no, doc_id, term, count(*) OVER (PARTITION BY term) AS holders,
        ln(1 + (docs - holders + 0.5) / (holders + 0.5))
            * frequency * 2.2 / (frequency + 1.2 * (0.25 + 0.75 * relative_length)) AS points
    FROM postings),
wanted AS (SELECT DISTINCT doc_id AS query_id, term FROM postings WHERE doc_id % 50 = 0),
hits AS (
    SELECT query_id, doc_id, sum(round(points * pow(2, 32))) / pow(2, 32) AS score
    FROM wanted JOIN weighed USING (term) GROUP BY query_id, row_no, doc_id)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM hits QUALIFY rank <= 10"""
