"""Query plan helpers shared by the operators: skew-safe joins and ordering, lookups, lineage truncation."""
