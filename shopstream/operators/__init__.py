"""DataFrame-to-DataFrame operators: parsing, dimensions, enrichment, ordering."""
