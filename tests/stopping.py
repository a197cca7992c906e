"""Fault injection helpers that simulate a job crashing between any two table writes."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from candlemill.sources.tables import Table

TABLE_WRITE_METHODS = ("append", "rewrite", "drop_days")


class Stopped(Exception):
    pass


@contextmanager
def stop_after(writes: int, methods=TABLE_WRITE_METHODS) -> Iterator[None]:
    """Raise ``Stopped`` after ``writes`` calls to ``methods`` complete, and on every later call."""
    call_count = 0

    def inject_crash(method):
        def wrapper(*args, **kwargs):
            nonlocal call_count
            result = method(*args, **kwargs) if call_count < writes else None
            call_count += 1
            if call_count >= writes:
                raise Stopped
            return result

        return wrapper

    with ExitStack() as patches:
        for name in methods:
            patches.enter_context(
                patch.object(Table, name, inject_crash(getattr(Table, name)))
            )
        yield


def run_until_crash(job: Callable[[], object], writes: int) -> bool:
    """Run a job with a crash injected after ``writes`` writes, and return whether it crashed."""
    try:
        with stop_after(writes):
            job()
    except Stopped:
        return True
    except StreamingQueryException as error:
        if Stopped.__name__ not in str(error):
            raise
        return True
    return False


def run_with_crash_retries(job: Callable[[], object]) -> None:
    """Retry a job until it completes, injecting the crash one write later on each attempt."""
    num_crashes = (
        next(writes for writes in count(1) if not run_until_crash(job, writes)) - 1
    )
    assert num_crashes > 0
