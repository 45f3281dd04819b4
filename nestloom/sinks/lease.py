"""A file-based lease that prevents concurrent runs on the same state."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import Event, Thread

from py4j.protocol import Py4JError, Py4JJavaError

from nestloom.paths import Path

log = logging.getLogger(__name__)

RENEWALS_PER_EXPIRY = 8


class AlreadyRunningError(RuntimeError):
    """Raised when another run holds the lease."""


class LeaseLostError(RuntimeError):
    """Raised when the lease has expired or another run has acquired it. This run must not commit any progress."""


class Lease:
    def __init__(self, folder: Path, expiry: timedelta):
        self._folder = folder
        self._seconds = expiry.total_seconds()
        latest_file = folder.last("[0-9]*")
        if latest_file and time.time() - latest_file.modified_at() < self._seconds:
            raise AlreadyRunningError(f"{latest_file} is held by another run")
        self.file = folder / f"{int(latest_file.name) + 1 if latest_file else 1:010d}"
        self._valid_until = time.monotonic() + self._seconds
        try:
            self.file.write_text("")
        except Py4JJavaError as error:
            if self.file.exists():
                raise AlreadyRunningError(
                    f"{self.file} has just been taken by another run"
                ) from error
            raise

    def confirm(self) -> None:
        """Raise :class:`LeaseLostError` unless the lease has been held continuously."""
        latest_file = self._folder.last("[0-9]*")
        if (
            time.monotonic() > self._valid_until
            or not latest_file
            or latest_file.name != self.file.name
        ):
            raise LeaseLostError(f"{self.file} is no longer held")

    def renew_until(self, stop_event: Event) -> None:
        """Renew until ``stop_event`` is set, retrying failures at the next interval. An expired lease stays expired."""
        while (
            not stop_event.wait(self._seconds / RENEWALS_PER_EXPIRY)
            and (now := time.monotonic()) < self._valid_until
        ):
            try:
                self.file.write_text("", overwrite=True)
            except (Py4JError, OSError):
                log.warning("could not renew %s", self.file, exc_info=True)
            else:
                if time.monotonic() < self._valid_until:
                    self._valid_until = now + self._seconds


@contextmanager
def lease(folder: Path, expiry: timedelta = timedelta(minutes=2)) -> Iterator[Lease]:
    """Hold the lease on ``folder`` for the duration of the ``with`` block.

    The lease file is renewed in a background thread and removed on exit. If a run is killed, its
    file expires but stays in place, and the next run uses the next sequence number.
    """
    active_lease = Lease(folder / "leases", expiry)
    stop_event = Event()
    renewal_thread = Thread(
        target=active_lease.renew_until, args=[stop_event], daemon=True
    )
    renewal_thread.start()
    try:
        yield active_lease
    finally:
        stop_event.set()
        renewal_thread.join()
        active_lease.file.remove()
