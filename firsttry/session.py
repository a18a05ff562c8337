"""Configuration and concurrent job submission helpers for the caller's Spark session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from operator import call

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which also determines slice and salt counts."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark config defaults without overriding values set by the user."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_together[T, R](
    spark: SparkSession, job: Callable[[T], R], inputs: Iterable[T], at_once: int = 8
) -> list[R]:
    """Run independent Spark jobs concurrently so that small jobs do not leave cores idle."""
    # Each wrapper gets its own copy of the local properties, where Spark stores per-query settings.
    jobs = [partial(inheritable_thread_target(spark)(job), item) for item in inputs]
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(call, jobs))


def run_splits_in_parallel[T, R](
    spark: SparkSession, job: Callable[[str, T], R], train: T, test: T
) -> dict[str, R]:
    """Run ``job(split, input)`` for train and test concurrently; return results keyed by split."""
    inputs = {"train": train, "test": test}
    return dict(
        run_together(spark, lambda split: (split, job(split, inputs[split])), inputs)
    )
