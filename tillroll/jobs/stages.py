"""Helpers for running job steps as named sequential stages or concurrently."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillroll.errors import StageError

log = logging.getLogger(__name__)

Name = TypeVar("Name")
Result = TypeVar("Result")


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log the stage's duration. On failure, raise a ``StageError`` naming the innermost failed stage."""
    start_time = time.monotonic()
    try:
        yield
    except StageError:
        raise
    except Exception as error:
        log.error("stage '%s' failed after %.1f s", name, time.monotonic() - start_time)
        raise StageError(name, error) from error
    log.info("stage '%s' took %.1f s", name, time.monotonic() - start_time)


def run_concurrently(
    spark: SparkSession, steps: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent steps concurrently so that straggler tasks do not leave cores idle.

    Every step runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
