SELECT entity, page_id, extract_id, outcome, node_count, has_next_page, end_cursor, error_message FROM checked_pages
