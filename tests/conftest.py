import math
import os

import duckdb
import pandas as pd
import pytest

from tideline.session import build_session

TABLES = ["behavior_log", "ad_click_log", "login_log", "order_log", "receipt_log",
          "sensor_reading", "marketing_log", "text_lines", "cube_fact", "rule_switch",
          "sensor_site", "order_amount", "receipt_amount", "reading_clock"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "tideline-tests", shuffle_partitions=4)
    yield s
    s.stop()


def duck(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    import datetime as _dt
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame, cols) -> list:
    out = []
    for rec in df[list(cols)].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (x is pd.NaT or (isinstance(x, float) and math.isnan(x))) else x)
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def assert_same(spark_df, expected: pd.DataFrame):
    cols = list(spark_df.columns)
    got = rows_of(spark_df.toPandas(), cols)
    want = rows_of(expected, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
