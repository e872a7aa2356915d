WITH landed AS (
    SELECT 'orders' AS entity, * FROM order_pages
    UNION ALL
    SELECT 'products', * FROM product_pages
), decoded AS (
    SELECT *, if(try(json_type(response)) = 'OBJECT', response, NULL) AS body,
           json_extract(body, '$.data.' || entity) AS listing,
           coalesce(json_type(listing, '$.edges') = 'ARRAY', false) AS usable
    FROM landed
)
SELECT entity, page_id, extract_id, request_cursor, fetched_at, listing, usable,
       CASE WHEN coalesce(response, '') = '' THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN usable THEN 'ok'
            WHEN json_array_length(body, '$.errors') > 0 THEN 'api_error'
            ELSE 'no_data' END AS outcome,
       if(usable, json_array_length(listing, '$.edges'), NULL)::INT AS node_count,
       if(usable, try_cast(listing ->> '$.pageInfo.hasNextPage' AS BOOLEAN), NULL) AS has_next_page,
       if(usable, listing ->> '$.pageInfo.endCursor', NULL) AS end_cursor,
       body ->> '$.errors[0].message' AS error_message
FROM decoded
