SELECT entity, page_id, fetched_at, unnest(range(node_count))::INT AS edge_pos,
       json_extract(unnest(json_extract(listing, '$.edges[*]')), '$.node') AS node
FROM checked_pages
WHERE usable
