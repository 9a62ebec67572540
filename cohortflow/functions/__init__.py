"""Column-level building blocks: predicates, parsers, bands and codes."""
