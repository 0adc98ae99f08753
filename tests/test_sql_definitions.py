"""Compare each warehouse query that has a SQL definition with that SQL's result in DuckDB."""

import inspect
import pkgutil
from importlib import import_module
from pathlib import Path

import pytest

from stemhouse.definitions import sql_definition
from stemhouse.extracts.catalogue import flat_catalogue
from stemhouse.extracts.production import production_fact_preview
from stemhouse.plans.production import production_fact_backfill
from stemhouse.plans.products import product_dimension_load
from tests.compare import assert_matches_sql, assert_same_rows, run_sql

PACKAGES = [
    import_module(f"stemhouse.{name}")
    for name in (
        "audits",
        "extracts",
        "feeds",
        "models",
        "plans",
        "reports",
        "streaming",
    )
]
MODULES = [
    import_module(module.name)
    for package in PACKAGES
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
]
DEFINED_QUERIES = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and sql_definition(function)
}


def test_every_sql_file_has_matching_query():
    sql_files = (
        file for package in PACKAGES for file in Path(package.__path__[0]).glob("*.sql")
    )
    assert {file.stem for file in sql_files} <= set(DEFINED_QUERIES)


@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_matches_sql_definition(spark, data_dir, name):
    assert_matches_sql(DEFINED_QUERIES[name], spark, data_dir)


@pytest.mark.parametrize(
    ("preview", "load"),
    [
        (production_fact_preview, production_fact_backfill),
        (flat_catalogue, product_dimension_load),
    ],
)
def test_preview_matches_load_sql_definition(spark, odd_dir, preview, load):
    assert_same_rows(preview(spark, odd_dir), run_sql(sql_definition(load), odd_dir))
