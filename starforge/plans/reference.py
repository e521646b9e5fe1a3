"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Listening queries keep theirs as ``.sql`` files beside their code (``.rows.sql``
files state a fact's rows apart from its generated ids and are used by the
tests only), the
arrivals queries as constants in ``arrivals.reference_sql``.  Views are
expected under the table names.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    from starforge.plans.arrivals.reference_sql import QUERIES

    out: dict[str, str] = {}
    for package in ("starforge.plans.listening", "starforge.plans.serving"):
        for item in resources.files(package).iterdir():
            # NAME.sql states a query's whole result; NAME.rows.sql its rows apart from generated ids
            if item.name.endswith(".sql") and item.name.count(".") == 1:
                out[item.name[:-4]] = item.read_text()
    out.update(QUERIES)
    return out
