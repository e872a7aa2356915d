SELECT * FROM product_docs QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY fetched_at DESC, doc_id DESC) = 1
