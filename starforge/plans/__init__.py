"""Table builders, analyses and whole jobs for the three data products.

``listening``: the listening star schema and its analyses.
``serving``: event CSV consolidation and query-specific keyed tables.
``arrivals``: cleaned border arrivals, city demographics and their star.
"""
