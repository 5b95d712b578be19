"""Running independent steps of a job at the same time."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def together(*steps: Callable[[], Any]) -> list[Any]:
    """Results of ``steps``, which take no arguments and don't need each other.

    While one step plans its query or waits for its last tasks, the tasks of
    another use the free cores. All steps end before this returns or raises
    the error of the first one that failed.
    """
    as_here = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(as_here(step)) for step in steps]
    return [step.result() for step in running]
