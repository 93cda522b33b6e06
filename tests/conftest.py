import os
from pathlib import Path

import pytest

from reelshelf.session import build_session
from reelshelf.sources.crawl_folder import CrawlFolder
from tests.support import golden
from tests.support.messy import MessyCrawlGenerator
from tests.support.sessions import MULTI_PARTITION_CONF, settings
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spread_out(spark):
    """Simulate large inputs by using many partitions and disabling automatic broadcast joins."""
    with settings(spark, MULTI_PARTITION_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **MessyCrawlGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def golden_data(spark, tmp_path_factory) -> CrawlFolder:
    folder = tmp_path_factory.mktemp("golden")
    return CrawlFolder(
        spark, write_tables(folder, anime_docs=golden.ANIME, manga_docs=golden.MANGA)
    )


@pytest.fixture
def crawl(spark, tmp_path_factory):
    """Return a factory that builds a crawl folder from rows keyed by table name."""
    return lambda **tables: CrawlFolder(
        spark, write_tables(tmp_path_factory.mktemp("in"), **tables)
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
