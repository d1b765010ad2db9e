"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("textmill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="textmill-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def norm(v):
    """A hashable, order-stable form of one cell, the same for Spark and DuckDB."""
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return str(v.date())
    if isinstance(v, datetime.date):
        return str(v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_of(df: pd.DataFrame) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.itertuples(index=False, name=None)), key=repr)
