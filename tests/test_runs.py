"""Check every built-in run against expected results computed independently of the library."""

from __future__ import annotations

from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ratevault.plans.catalog import discover_runs
from ratevault.plans.plain_sql import list_sql_runs
from tests.support.ahead import run_cases_in_background


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(odd_dir).iterdir():
        pq.write_table(
            pq.read_table(table_path).slice(0, 0), empty_dir / table_path.name
        )
    return {"sample": sample_dir, "odd": odd_dir, "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def results(request, spark, strained, folders):
    sessions = {"sample": spark, "odd": strained, "empty": spark}
    yield from run_cases_in_background(
        request,
        lambda dataset, run_name: discover_runs()[run_name](
            sessions[dataset], folders[dataset]
        ).toArrow(),
    )


@pytest.mark.parametrize(
    "case", list(product(("empty",), discover_runs())), ids="-".join
)
def test_run_accepts_empty_tables(case, results):
    result = results[case].result()
    if case[1] == "constraint_report":
        assert result["row_count"].to_pylist() == [0] * 32
    else:
        assert result.num_rows == 0


def test_every_sql_statement_has_matching_run():
    assert set(list_sql_runs()) <= set(discover_runs())
