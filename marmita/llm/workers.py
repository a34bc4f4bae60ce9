"""State cached per Python worker and reused across tasks. Losing it affects performance, not correctness."""

from collections.abc import Callable, Hashable
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")


class WorkerLocal(Generic[T]):
    """A value lazily initialized once per worker by calling ``factory(*arguments)``.

    The arguments are broadcast, so they must be plain data whose size does not depend on the corpus.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *arguments: object
    ):
        self._build = factory
        self._state = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        state = self._state.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class BoundedCache(dict):
    """A dictionary that computes values on a cache miss and holds at most ``limit`` entries.

    When the cache is full, the newest half is evicted because frequent keys in text tend to be seen first.
    """

    def __init__(self, compute: Callable, limit: int):
        self._compute, self._limit = compute, limit

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self._limit:
            for _ in range(len(self) - self._limit // 2):
                self.popitem()
        value = self[key] = self._compute(key)
        return value
