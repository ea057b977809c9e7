"""Sales, product and stock reports, marts and significance tests over the warehouse."""
