import os
from collections.abc import Iterator
from contextlib import nullcontext

import pytest
from pyspark.sql import SparkSession

from stackwatch.session import build_session
from tests.building import as_if_large
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use only the C1 JIT compiler, which suits a JVM that runs thousands of tiny jobs.
    jit_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    driver_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": jit_options,
    }
    # Retry failed tasks, as a cluster would.
    session = build_session(
        "local[*,2]", {"spark.sql.shuffle.partitions": "8", **driver_conf}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(params=["small", "as_if_large"])
def either_way(request, spark) -> Iterator[None]:
    with (
        as_if_large(spark, longest_series=40)
        if request.param == "as_if_large"
        else nullcontext()
    ):
        yield
