"""Fault injection helpers that crash a job at its commit points and restart it."""

from collections.abc import Callable
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from farehouse.storage.journal import Journal


class Killed(Exception):
    """Raised to simulate failure of the node running a job."""


def run_with_injected_crashes(job: Callable[[], object]) -> None:
    """Run a job with injected crashes, restarting it until it completes.

    The job crashes once after writing files but before any commit, and once after its first commit
    to each table.
    """
    original_commit = Journal.add
    triggered_points = set()

    def crash_once(crash_point: str) -> None:
        if crash_point not in triggered_points:
            triggered_points.add(crash_point)
            raise Killed(crash_point)

    def commit_with_crashes(journal: Journal, entry: dict) -> None:
        crash_once("before any commit")
        original_commit(journal, entry)
        crash_once(journal.folder.path)

    with patch.object(Journal, "add", commit_with_crashes):
        while not _try_run_job(job):
            pass
    assert len(triggered_points) > 1, "the job committed nothing"


def _try_run_job(job: Callable[[], object]) -> bool:
    try:
        job()
    except Killed:
        return False
    except StreamingQueryException as exc:
        if Killed.__name__ not in str(exc):
            raise
        return False
    return True
