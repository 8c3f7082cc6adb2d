"""Check each built-in query against its reference SQL, where one is defined."""

import functools
import importlib
import pkgutil

import pytest

from basketloom import plans
from basketloom.plans import purchase_log
from tests.comparing import assert_matches_sql
from tests.result_types import assert_result_types

MODULES = [
    importlib.import_module(f"{plans.__name__}.{module.name}")
    for module in pkgutil.iter_modules(plans.__path__)
]
DEFINED_IN_SQL = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in MODULES
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
]


@pytest.fixture(scope="module", autouse=True)
def shared_preparation():
    """Memoize basket preparation, which most queries share, so it runs once per data directory."""
    with pytest.MonkeyPatch.context() as patch:
        for prepare_fn in (purchase_log.basket_collection, purchase_log.ranked_baskets):
            cached_fn = functools.cache(prepare_fn)
            for module in MODULES:
                patch.setattr(module, prepare_fn.__name__, cached_fn, raising=False)
        yield


@pytest.mark.parametrize(("query", "sql"), DEFINED_IN_SQL)
def test_query_matches_reference_sql(spark, tables, query, sql):
    result_df = query(spark, tables)
    assert_result_types(query.__name__, result_df)
    assert_matches_sql(result_df, sql, tables)
