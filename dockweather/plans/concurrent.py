"""Run independent Spark jobs of one stage side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_together(*steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs; return their results.

    Spark schedules jobs submitted from several threads at once, so a stage
    with few tasks does not leave the rest of the cluster idle. The first
    failure is raised after all steps finish.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
