"""Lease-based locking that allows only one run at a time to write to a lake."""

import threading
import time
import uuid
from datetime import timedelta

from py4j.protocol import Py4JError

from perilune.reporting import log
from perilune.sources.files import ConcurrentWriteError, Journal

LEASE_DURATION = timedelta(minutes=3)


class LakeBusyError(ConcurrentWriteError):
    """Raised when another run holds the lake's lease."""


class Lease:
    """An exclusive write lease, held within a `with` block and renewed by a background thread.

    If a run is killed, renewal stops and the lease expires after `duration`, with no manual cleanup.
    A run that stalls long enough to lose the lease to another run fails `check` and can no longer commit.
    """

    def __init__(self, journal: Journal, duration: timedelta = LEASE_DURATION):
        self._journal = journal
        self._seconds = duration.total_seconds()
        self._holder = uuid.uuid4().hex
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._keep_renewing, daemon=True)

    def __enter__(self) -> "Lease":
        version, entry = self._journal.last()
        remaining_seconds = entry.get("expires_at", 0) - time.time()
        if remaining_seconds > 0:
            raise LakeBusyError(
                f"Another run holds the lake; its lease lasts {remaining_seconds:.0f} s more"
            )
        self._record(version, time.time() + self._seconds)
        self._renewer.start()
        return self

    def __exit__(self, *_: object) -> None:
        self._released.set()
        self._renewer.join()
        version, entry = self._journal.last()
        if entry["holder"] == self._holder:
            self._record(version, 0)

    def check(self) -> None:
        """Raise `LakeBusyError` if another run has acquired the lease."""
        self._own_entry()

    def _own_entry(self) -> int:
        version, entry = self._journal.last()
        if entry["holder"] != self._holder:
            raise LakeBusyError("The lease expired and another run took the lake over")
        return version

    def _record(self, previous_version: int, expires_at: float) -> None:
        self._journal.add(
            previous_version + 1, {"holder": self._holder, "expires_at": expires_at}
        )

    def _keep_renewing(self) -> None:
        while not self._released.wait(self._seconds / 3):
            try:
                self._record(self._own_entry(), time.time() + self._seconds)
            except ConcurrentWriteError:
                return
            except Py4JError:
                log.warning(
                    "Could not renew the lease; trying again later", exc_info=True
                )
