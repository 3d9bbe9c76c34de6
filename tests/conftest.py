import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("yearcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="yearcast-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_views(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("train_lines", "test_lines", "song_arrivals"):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def write_text_lines(lines, order_col: str, value_col: str, folder: str) -> None:
    """A small table as one text file in a folder, the values in ascending ``order_col``, one line each."""
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8", newline="") as out:
        out.writelines(f"{row[0]}\n" for row in lines.orderBy(order_col).select(value_col).collect())


def close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def normalise(rows, key_count):
    out = [tuple(r) for r in rows]
    return sorted(out, key=lambda r: tuple(str(v) for v in r[:key_count]) if key_count else tuple(str(v) for v in r))


def assert_same_rows(got, want, key_count=1, rel=1e-6, abs_tol=1e-6):
    g = normalise(got, key_count)
    w = normalise(want, key_count)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for x, y in zip(g, w):
        assert len(x) == len(y), f"width {x} vs {y}"
        assert close(list(x), list(y), rel, abs_tol), f"\n got  {x}\n want {y}"
