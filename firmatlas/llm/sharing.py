"""Broadcast a model of bounded size so that each Python worker loads it once."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """A wrapper that unpickles to the wrapped value. A plain broadcast would pickle the value's class by reference."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model without requiring this library on the executors. Workers cache the model across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
