"""A single-writer lease per target, coordinated only through the shared file system."""

from __future__ import annotations

import logging
import random
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError

from kerbline.errors import TargetBusyError
from kerbline.runtime.files import OwnedPath, HadoopPath

log = logging.getLogger(__name__)

LEASE_SECONDS = 120
_RENEWALS_PER_LEASE = 8
# The holder treats the lease as expired before others can take it, leaving time to finish a commit.
_SAFE_LEASE_FRACTION = 0.75


@contextmanager
def writer_lease(
    folder: HadoopPath, seconds: float = LEASE_SECONDS, wait: bool = False
) -> Iterator[Callable[[], bool]]:
    """Acquire the lease in ``folder``. If it is taken, ``wait`` or raise ``TargetBusyError``.

    A writer creates a lease file and then checks for others, so if two writers race, at least one
    backs off. A heartbeat thread renews the lease while the writer is alive. If the writer is
    killed, its lease expires after ``seconds`` and needs no cleanup.

    Yields a function that returns whether the lease is still held. Failed renewals are retried,
    but once the lease may have expired, it is permanently lost.
    """
    lease_file = OwnedPath(folder, "claim")
    released = threading.Event()
    renewed_at = 0.0

    def is_held() -> bool:
        return time.monotonic() - renewed_at < _SAFE_LEASE_FRACTION * seconds

    def try_acquire() -> bool:
        nonlocal renewed_at
        renewed_at = time.monotonic()
        lease_file.write_text("")
        mtimes = folder.modification_times()
        now = mtimes.pop(lease_file.name)
        return all(now - mtime >= seconds for mtime in mtimes.values())

    def renew() -> None:
        nonlocal renewed_at
        while not released.wait(seconds / _RENEWALS_PER_LEASE) and is_held():
            started_at = time.monotonic()
            try:
                lease_file.write_text("")
            except (OSError, Py4JError) as error:
                log.warning("Could not renew the lease in %s: %s", folder, error)
            else:
                renewed_at = started_at if is_held() else renewed_at

    while not try_acquire():
        lease_file.discard()
        if not wait:
            raise TargetBusyError(f"Another writer holds the lease in {folder}")
        time.sleep(random.uniform(0.5, 2))
    heartbeat_thread = threading.Thread(target=renew, daemon=True)
    heartbeat_thread.start()
    try:
        yield is_held
    finally:
        released.set()
        heartbeat_thread.join()
        lease_file.discard()
