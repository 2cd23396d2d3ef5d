from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.rough_data import write_dirty_copy
from tests.support import (
    LOW_LIMITS_CONF,
    configured,
    get_data_dir,
    create_local_session,
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return create_local_session()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the smallest datasets with added nulls, duplicates and a hot key."""
    return write_dirty_copy(get_data_dir("sf0.001"), tmp_path_factory.mktemp("rough"))


@pytest.fixture(params=["roomy", "cramped"])
def sizing(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Run a test twice: with the default query plans, and with those for oversized keys and tables."""
    with configured(spark, LOW_LIMITS_CONF if request.param == "cramped" else {}):
        yield request.param
