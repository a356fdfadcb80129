"""Verify that every analysis with a SQL equivalent returns exactly the same rows as that SQL."""

import pytest

from coinherit.operators import layouts
from coinherit.queries.catalog import get_analyses, get_sql_statement
from tests.compare import assert_same_rows, run_sql
from tests.running import run_analyses_concurrently

ANALYSES_WITH_STATEMENTS = [name for name in get_analyses() if get_sql_statement(name)]


def check(actual, name: str, folder: str) -> None:
    expected = run_sql(get_sql_statement(name), folder)
    assert len(expected), "an empty result would prove little"
    assert_same_rows(actual, expected)


def get_selected_names(request, test) -> list[str]:
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test
    ]


@pytest.fixture(scope="module")
def results(spark, study, request):
    return run_analyses_concurrently(
        spark, study, get_selected_names(request, test_on_odd_rows)
    )


@pytest.mark.parametrize("name", ANALYSES_WITH_STATEMENTS)
def test_on_odd_rows(results, study, name):
    check(results[name].result(), name, study)


@pytest.mark.parametrize("name", ["genotype_dosage", "filter_samples_by_position"])
def test_matches_sql_with_sliced_call_arrays(spark, study, monkeypatch, name):
    monkeypatch.setattr(layouts, "MIN_SLICED_BYTES", 0)
    monkeypatch.setattr(layouts, "MAX_SLICED_SHARE", 1)
    check(get_analyses()[name](spark, study).toArrow(), name, study)


@pytest.mark.parametrize(
    "name", ["filter_samples_by_position", "ld_after_qc", "variant_qc"]
)
def test_matches_sql_on_wide_panel(spark, data_dir, name):
    folder = str(data_dir / "sf0.01")
    check(get_analyses()[name](spark, folder).toArrow(), name, folder)
