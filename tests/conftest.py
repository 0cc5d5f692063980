import os
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path
from uuid import uuid4

import pytest

from ordermill.cli import named_queries
from ordermill.plans.warehouse import Warehouse
from ordermill.session import build_session
from ordermill.sources import key_ranges
from ordermill.sources.store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "ordermill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Avoid UTC and UTF-8 to expose any dependence on the time zone or the default charset.
            "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def query_result(request, spark):
    """Provide a function that returns a query's dtypes and rows, for modules parametrized by query ``name``.

    A query on small tables uses few cores, so the selected queries are run ahead of their tests in a thread pool.
    """
    selected_queries = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if test.path == request.path
    )

    def run_query(name: str, data_dir: Path) -> tuple[list, list]:
        result = named_queries()[name](spark, str(data_dir))
        return result.dtypes, result.collect()

    @cache
    def submit_queries(data_dir: Path) -> dict[str, Future]:
        return {
            name: pool.submit(run_query, name, data_dir) for name in selected_queries
        }

    pool = ThreadPoolExecutor(4)
    yield lambda name, data_dir: submit_queries(data_dir)[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "ware house"), prefix=f"test_{uuid4().hex[:8]}_"
    )


@pytest.fixture
def small_ranges(monkeypatch) -> None:
    """Shrink key ranges so that a small table is split into many of them, like a large table."""
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", 5)
