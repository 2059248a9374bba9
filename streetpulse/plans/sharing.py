"""Helpers for broadcasting this package's objects to executors where it is not installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` with its class definitions, which a regular broadcast would pickle by reference."""
    return spark.sparkContext.broadcast(PickleByValue(value))


class PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
