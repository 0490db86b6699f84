"""Shared fixtures: one local session and helpers that write small input tables."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tessera-tests", shuffle_partitions=4,
                            spark__ui__showConsoleProgress="false")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="tessera-tests-")
        session.conf.set("spark.checkpoint.dir", root)
        session.sparkContext.setCheckpointDir(root)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tables(tmp_path):
    """Write ``{name: (rows, arrow_schema)}`` as single Parquet files; return the folder."""
    def write(specs: dict[str, tuple[list[tuple], pa.Schema]]) -> str:
        for name, (rows, schema) in specs.items():
            cols = list(zip(*rows)) if rows else [[] for _ in schema.names]
            arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, schema)]
            pq.write_table(pa.Table.from_arrays(arrays, schema=schema), tmp_path / f"{name}.parquet")
        return str(tmp_path)
    return write


def as_set(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def pdf(df) -> pd.DataFrame:
    return df.toPandas()


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()
