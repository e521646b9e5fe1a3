"""Event CSV consolidation and the three query-specific keyed serving tables."""
