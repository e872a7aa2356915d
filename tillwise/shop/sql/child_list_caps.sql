SELECT child_list, page_id, edge_pos, node ->> 'id' AS node_id,
       coalesce(json_array_length(node, path), 0)::INT AS landed, least(landed, cap) AS kept, landed >= cap AS at_cap,
       [json_extract_string(node, concat(path, '[', i, '].node.', label)) FOR i IN range(kept)] AS kept_labels
FROM page_nodes
JOIN (VALUES ('orders', 'discounts', '$.discountApplications.edges', 'code', 10),
             ('orders', 'line_items', '$.lineItems.edges', 'sku', 100),
             ('products', 'variants', '$.variants.edges', 'sku', 100)) lists(entity, child_list, path, label, cap)
    USING (entity)
