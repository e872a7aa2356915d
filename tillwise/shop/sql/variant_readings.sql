-- Each identified variant as each fetch of its product showed it.
WITH fetches AS (
    SELECT *, row_number() OVER in_time AS fetch_no, lead(fetched_at) OVER in_time AS next_fetch
    FROM (SELECT product_id, fetched_at, variants
          FROM product_docs
          QUALIFY row_number() OVER (PARTITION BY product_id, fetched_at ORDER BY doc_id DESC) = 1)
    WINDOW in_time AS (PARTITION BY product_id ORDER BY fetched_at)
)
SELECT product_id, fetched_at, fetch_no, next_fetch, v.variant_id, v.sku, $money(v.price) AS price,
       $money(v.unit_cost.amount) AS cost_amount, v.unit_cost.currency_code AS cost_currency,
       v.inventory_quantity AS stock
FROM (SELECT * EXCLUDE (variants), unnest(variants) AS v, unnest(range(len(variants))) AS place FROM fetches)
WHERE v.variant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, fetched_at, v.variant_id ORDER BY place) = 1
