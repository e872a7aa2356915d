SELECT * EXCLUDE (cutoff) FROM customers_by_cutoff WHERE cutoff = 'infinity'
