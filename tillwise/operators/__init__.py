"""DataFrame-to-DataFrame transformations.

Terminology: a *line* is a row of the purchases table, including duplicates; the *catalogue* is the
products table keyed by `product_id`; a *cell* is a customer-product pair; *labels* map customers
to segments.
"""
