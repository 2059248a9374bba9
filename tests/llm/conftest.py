from collections.abc import Callable

import pytest
from pyspark.sql.udf import UserDefinedFunction

from streetpulse.llm.documents import MAX_BROADCAST_RECORDS


@pytest.fixture(autouse=True)
def few_partitions(configure: Callable) -> None:
    configure("spark.sql.shuffle.partitions", 3)


@pytest.fixture
def without_broadcasts(configure: Callable) -> None:
    """Disable broadcast joins to simulate tables that are too large to broadcast."""
    configure(MAX_BROADCAST_RECORDS, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def without_python_workers(monkeypatch: pytest.MonkeyPatch) -> None:
    def fail_on_udf(*_args: object, **_kwargs: object) -> None:
        raise AssertionError("this operator must use built-in functions only")

    monkeypatch.setattr(UserDefinedFunction, "__init__", fail_on_udf)
