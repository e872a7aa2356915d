"""Reference implementations of the corpus queries in plain DuckDB SQL, as far as SQL can express them. Clarity takes priority over scalability."""

PAGE_REVISITS = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS original,
           unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[5 * n + 1 : 5 * n + 5])::INT]
                        FOR n IN range(32)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to, url
FROM payloads
"""

SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized
    GROUP BY source
), levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER smaller, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER smaller, 0)) AS per_weight
    FROM sources
    WINDOW smaller AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(per_weight) FROM levels)) AS target
FROM sized
JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

SHINGLE_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n + 1 : n + 3], ' ') FOR n IN range(greatest(len(words) - 2, 1))]) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b)
    JOIN sizes x ON x.doc_id = a
    JOIN sizes y ON y.doc_id = b
    WHERE a <> b AND 100 * common >= 90 * (x.n_shingles + y.n_shingles - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes
JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""

MAXIMAL_CHATS = """
WITH chats AS (
    SELECT conv_id, list(concat('<|im_start|>', coalesce(role, 'unknown'), chr(10), text, '<|im_end|>', chr(10))
                         ORDER BY turn NULLS LAST) AS turns
    FROM (SELECT DISTINCT * FROM conversations)
    GROUP BY conv_id
)
SELECT min(conv_id) AS conv_id, len(turns) AS n_turns, count(*) AS n_copies, array_to_string(turns, '') AS text
FROM chats
WHERE NOT EXISTS (FROM chats longer
                  WHERE len(longer.turns) > len(chats.turns) AND longer.turns[: len(chats.turns)] = chats.turns)
GROUP BY turns
"""
