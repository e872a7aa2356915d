WITH RECURSIVE links AS (
    SELECT entity, extract_id, request_cursor, if(has_next_page, end_cursor, NULL) AS next_cursor, node_count
    FROM checked_pages
    WHERE usable
    QUALIFY row_number() OVER (PARTITION BY entity, extract_id, request_cursor ORDER BY page_id DESC) = 1
), walk AS (
    SELECT *, []::VARCHAR[] AS visited FROM links WHERE request_cursor IS NULL
    UNION ALL
    SELECT links.*, list_append(visited, links.request_cursor)
    FROM walk
    JOIN links ON walk.entity = links.entity AND walk.extract_id = links.extract_id
        AND walk.next_cursor = links.request_cursor AND NOT list_contains(visited, links.request_cursor)
), ends AS (
    SELECT entity, extract_id, count(*) AS pages, sum(node_count) AS nodes,
           last(next_cursor ORDER BY len(visited)) AS resume_cursor
    FROM walk
    GROUP BY ALL
), landed AS (
    SELECT entity, extract_id, count(*) AS cursors FROM links GROUP BY ALL
)
SELECT entity, extract_id, pages IS NOT NULL AND resume_cursor IS NULL AS complete, resume_cursor,
       coalesce(pages, 0) AS pages_reached, coalesce(nodes, 0)::BIGINT AS nodes_reached,
       coalesce(cursors, 0) - pages_reached AS stranded_pages
FROM (SELECT DISTINCT entity, extract_id FROM checked_pages)
LEFT JOIN ends USING (entity, extract_id)
LEFT JOIN landed USING (entity, extract_id)
