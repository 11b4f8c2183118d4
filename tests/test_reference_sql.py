"""Every job that has reference SQL beside it returns the same rows as that SQL
run by DuckDB over the same tables."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import assert_same_rows, duck_for

MODULES = ["fares", "connections", "text", "baseball", "weather", "graph", "delay", "regression",
           "routing", "user", "punctuality", "aircraft", "search"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"skyfold.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(m, attr[:-4].lower(), id=f"{m}.{attr[:-4].lower()}"))
    return out


@pytest.fixture(scope="module")
def tiny_duck(tiny_dir):
    return duck_for(tiny_dir)


@pytest.mark.parametrize("module,name", _cases())
def test_job_matches_reference_sql(spark, tiny_dir, tiny_duck, module, name):
    mod = importlib.import_module(f"skyfold.plans.{module}")
    df = getattr(mod, name)(spark, tiny_dir)
    assert_same_rows(df, tiny_duck, getattr(mod, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["missed_connection_rates", "daily_missed_connections",
                                  "route_planner"])
def test_larger_scale_matches_reference_sql(spark, small_dir, duck, name):
    mod = importlib.import_module("skyfold.plans.connections" if "connection" in name
                                  else "skyfold.plans.routing")
    assert_same_rows(getattr(mod, name)(spark, small_dir), duck, getattr(mod, name.upper() + "_SQL"))


@pytest.fixture(scope="module")
def odd_dir():
    import os

    from tests.conftest import data_root
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("module,name", _cases())
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_duck, module, name):
    """The same comparison on tables with nulls, repeated rows and repeated keys."""
    mod = importlib.import_module(f"skyfold.plans.{module}")
    assert_same_rows(getattr(mod, name)(spark, odd_dir), odd_duck,
                     getattr(mod, name.upper() + "_SQL"))
