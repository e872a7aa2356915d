WITH missing AS (
    SELECT entity, extract_id, unnest([NULL, if(has_next_page, end_cursor, NULL)]) AS wanted FROM checked_pages
    EXCEPT
    SELECT entity, extract_id, request_cursor FROM checked_pages WHERE usable
)
SELECT entity, extract_id, count(*) AS missing_pages FROM missing GROUP BY ALL
