"""Shared pytest fixtures."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.session import override_settings
from millrace.storage.scratch import clear_scratch
from millrace.storage.warehouse import Warehouse
from tests.awkward_tables import write_tables
from tests.support import LARGE_SCALE_SETTINGS, local_session, scale_dir


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    yield session
    clear_scratch(session)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_huge(spark):
    with override_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request, spark):
    """Run a test twice: with broadcast joins and plain windows, then with salting and slicing."""
    with override_settings(
        spark, LARGE_SCALE_SETTINGS if request.param == "huge" else {}
    ):
        yield


@pytest.fixture
def small_udf_batches_only(monkeypatch):
    """Make Arrow UDFs fail on input batches larger than 4 MB."""
    original_arrow_udf = F.arrow_udf

    def size_limited_arrow_udf(func, return_type):
        def wrapper(values: pa.Array) -> pa.Array:
            if values.nbytes > 4_000_000:
                raise ValueError(f"a batch of {values.nbytes} bytes")
            return func(values)

        return original_arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", size_limited_arrow_udf)


@pytest.fixture(scope="session")
def sample_dir():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
