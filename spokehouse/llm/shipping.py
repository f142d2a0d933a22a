"""Broadcast a model of bounded size to the executors."""

from __future__ import annotations

import pickle
from typing import Generic, TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class _CloudpickleWrapper(Generic[Value]):
    def __init__(self, value: Value):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast an object and its class using cloudpickle. A plain broadcast needs executors to import the class."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
