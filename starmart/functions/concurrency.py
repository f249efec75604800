"""Run independent Spark actions side by side.

Writing many small, unrelated tables one after another leaves the cluster idle between
jobs while each one is planned and scheduled.  Submitting them from a few driver threads
lets Spark run their stages together; large jobs still share the cluster through the
scheduler.  The first failure is raised once every submitted action has finished.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

DEFAULT_WORKERS = 4


def run_all(
    actions: dict[str, Callable[[], object]], workers: int = DEFAULT_WORKERS
) -> dict[str, object]:
    """Run every action (each one or more Spark jobs); returns their results by name."""
    if not actions:
        return {}
    with ThreadPoolExecutor(max_workers=min(workers, len(actions))) as pool:
        futures = {name: pool.submit(fn) for name, fn in actions.items()}
    results, errors = {}, []
    for name, fut in futures.items():
        exc = fut.exception()
        if exc is not None:
            errors.append(exc)
        else:
            results[name] = fut.result()
    if errors:
        raise errors[0]
    return results
