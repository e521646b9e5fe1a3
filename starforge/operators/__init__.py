"""Generic DataFrame operators: transforms, joins, keys, merges, sinks, quality checks.

Operators take column names and keys as arguments and know nothing about any
particular data set; the table builders in ``starforge.plans`` compose them.
"""
