"""Serialization helpers for Python code that runs inside Spark tasks."""

from __future__ import annotations

import pickle
import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def register_pickle_by_value(module_name: str) -> None:
    """Register a module or package so its functions and classes are pickled by value with the tasks that use them.

    The module then does not need to be installed on the executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object, pickling registered classes by value. By default, Spark pickles them by reference."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(value)))


class _Pickled(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)
