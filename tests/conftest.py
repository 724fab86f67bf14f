import os
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import pytest

from reelatlas.search import tiles
from reelatlas.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The suite runs thousands of tiny jobs that finish before full JIT optimization pays off.
    options = {"spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1"}
    session = build_session(
        local_cores=8,
        options=options | {"spark.local.dir": str(tmp_path_factory.mktemp("spark"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    """Return the path to the 200-film dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to the 2,000-film dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to the 20,000-film dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write an edge-case dataset with nulls, ties, duplicates, hot keys and malformed values, and return its path."""
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_edge_case_tables()
    )


@pytest.fixture
def rows_sent_to_tiles(monkeypatch):
    """Record the query and candidate row counts for every shuffle of sparse vectors into tiles."""
    row_counts, original_run = [], tiles._run

    def run_spy(queries, candidates, *args, **kwargs):
        if dict(queries.dtypes)["vector"].startswith("struct"):
            row_counts.append(queries.selectExpr("sum(blocks)").first()[0] or 0)
            row_counts.append(candidates.selectExpr("sum(shards)").first()[0] or 0)
        return original_run(queries, candidates, *args, **kwargs)

    monkeypatch.setattr(tiles, "_run", run_spy)
    return row_counts


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that runs a callable and measures its shuffle write size in bytes."""
    local_dir = Path(spark.sparkContext.getConf().get("spark.local.dir"))

    def list_shuffle_files():
        return set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))

    def measure(action):
        existing_files = list_shuffle_files()
        sizes = {}
        done = False
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(action)
            # Spark can clean up a finished job's shuffle files at any time, so poll while the action runs.
            while not done:
                done = wait([future], timeout=0.2).done
                for file in list_shuffle_files() - existing_files - sizes.keys():
                    with suppress(FileNotFoundError):
                        sizes[file] = file.stat().st_size
        future.result()
        return sum(sizes.values())

    return measure


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that even small inputs span multiple partitions."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that small tables use shuffle joins, as large ones would."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.unset(conf_key)
