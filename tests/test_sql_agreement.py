"""Every job that has a SQL statement of its result agrees with it, run in DuckDB.

Jobs and statements are paired by name: ``job`` and ``JOB_SQL`` in the same
module.  Both read the same stored tables.  Set ONTIME_CHECK_SETS to a
comma-separated list of data sets (default: sf0.01 and odd).
"""

import importlib
import inspect
import os

import pytest

from ontime.testing import diff_rows, duckdb_rows, spark_rows

MODULES = ["reports", "breakdowns", "trends", "causes", "quality", "partners", "sketches",
           "ingest", "publishing", "streams", "shipments", "mix", "planning"]
SETS = os.environ.get("ONTIME_CHECK_SETS", "sf0.01,odd").split(",")


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"ontime.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if fn.__module__ == mod.__name__ and isinstance(sql, str):
                out.append((m, name))
    return out


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("data_set", SETS)
@pytest.mark.parametrize("module,name", PAIRS)
def test_job_matches_sql(spark, module, name, data_set):
    mod = importlib.import_module(f"ontime.plans.{module}")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], data_set)
    df = getattr(mod, name)(spark, folder)
    want, cols = duckdb_rows(getattr(mod, f"{name.upper()}_SQL"), folder)
    assert set(cols) <= set(df.columns)
    msg = diff_rows(spark_rows(df.select(*cols)), want)
    assert not msg, msg
