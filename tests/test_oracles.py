"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import importlib
import inspect
import os

import pytest

from conftest import assert_same, data_dir, duck

MODULES = ["traffic", "sensors", "logins", "orders", "ads", "words", "marketing", "cubes",
           "connectors", "wall_clock"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tideline.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and hasattr(mod, name.upper() + "_SQL"):
                out.append((m, name))
    return out


CASES = _cases()


def test_every_module_has_cases():
    assert len(CASES) > 80


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_matches_reference_sql(spark, module, name, folder):
    mod = importlib.import_module(f"tideline.plans.{module}")
    base = data_dir(folder) if folder != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = getattr(mod, name)(spark, base)
    assert_same(got, duck(getattr(mod, name.upper() + "_SQL"), base))
