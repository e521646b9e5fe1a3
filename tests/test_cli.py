"""The command line runs a query by name and writes its result."""

from __future__ import annotations

import pytest

from starforge.__main__ import find_query, main
from starforge.session import run_folder


def test_query_by_name_writes_parquet(spark, small_dir):
    out = run_folder(spark, "cli")
    main(["query", "dim_songs", "--data", small_dir, "--out", out])
    assert spark.read.parquet(f"{out}/result").count() == find_query("dim_songs")(spark, small_dir).count()


def test_unknown_query_is_refused():
    with pytest.raises(SystemExit):
        find_query("no_such_query")
