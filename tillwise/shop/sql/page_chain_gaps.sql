SELECT page.entity, page.page_id, page.extract_id, page.end_cursor AS missing_cursor,
       count(next.page_id) AS failed_attempts
FROM checked_pages page
LEFT JOIN checked_pages next
    ON page.entity = next.entity AND page.extract_id = next.extract_id AND page.end_cursor = next.request_cursor
WHERE page.has_next_page AND page.end_cursor IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (next.usable) = 0
