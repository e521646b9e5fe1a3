"""Each query with reference SQL returns exactly the rows that SQL returns (as a multiset)."""

from __future__ import annotations

import pytest

from starforge.operators.quality import DataQualityError
from starforge.plans.arrivals import queries as arrivals
from starforge.plans.listening import queries as listening
from starforge.plans.reference import reference_queries
from tests.compare import assert_same, duckdb_rows, spark_rows

QUERIES = {name: getattr(mod, name)
           for mod in (listening, arrivals)
           for name in reference_queries() if hasattr(mod, name)}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    if name == "arrivals_star_load" and folder == "odd":
        # the odd census gives some cities two population rows, so the gate must stop the load
        with pytest.raises(DataQualityError, match="city_population"):
            QUERIES[name](spark, data_dir)
        return
    columns, got = spark_rows(QUERIES[name](spark, data_dir))
    expected = duckdb_rows(data_dir, reference_queries()[name], columns)
    assert_same(got, expected, f"{name} on {folder}")
