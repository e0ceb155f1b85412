"""One merge at a time per curated table, across threads, processes and machines.

Merges take numbered turns in the table's ``_turns`` folder. A turn is taken by creating
its file, which only one writer can do, and given back by a second file. The holder shows
that it is alive by adding a file now and then. Who waits and sees no new one for the
length of a lease, by its own clock, takes the next turn, so a crashed merge blocks
the others for a short while only. A holder that lost its turn that way finds out before it
publishes anything.

The storage must refuse to create a file that exists, as HDFS and local disks do.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from farecrest.sources.curated import FileSystem, create_new

log = logging.getLogger("farecrest")
LEASE_SECONDS = 60.0


class Turn:
    """A merge's turn on one table."""

    def __init__(self, fs: FileSystem, folder: str, number: int):
        self._fs, self._folder, self.number = fs, folder, number

    def file(self, what: str = "") -> str:
        return f"{self._folder}/{self.number:08d}{what}"

    def confirm(self) -> None:
        """Fail if another merge took over, which only happens after a long silence of this one."""
        if _latest(self._fs, self._folder)[0] != self.number:
            raise RuntimeError(f"turn {self.number} on {self._folder} expired; nothing was published")


def _latest(fs: FileSystem, folder: str) -> tuple[int, list[str]]:
    """Number and files of the last turn; 0 without one."""
    files = fs.list_files(folder)
    last = max((f[:8] for f in files), default="0")
    return int(last), [f for f in files if f.startswith(last)]


def _take(fs: FileSystem, folder: str, lease: float, patience: float) -> Turn:
    began = changed = time.monotonic()
    seen: list[str] = []
    while True:
        number, files = _latest(fs, folder)
        now = time.monotonic()
        if files != seen:
            seen, changed = files, now
        free = number == 0 or f"{number:08d}-done" in files
        if free or now - changed > lease:
            if not free:
                log.warning("turn %d on %s was abandoned", number, folder)
            turn = Turn(fs, folder, number + 1)
            if create_new(fs, turn.file()):
                return turn
        elif now - began > patience:
            raise TimeoutError(f"another merge holds {folder}")
        else:
            time.sleep(min(1.0, lease / 4))


@contextmanager
def merge_lock(spark: SparkSession, path: str, lease: float = LEASE_SECONDS, patience: float = 6 * 3600.0) -> Iterator[Turn]:
    """Wait for a turn on the table at ``path`` and hold it; fails after ``patience`` seconds of waiting."""
    fs = FileSystem(spark, path)
    turn = _take(fs, f"{path}/_turns", lease, patience)
    over = threading.Event()

    def stay_alive() -> None:
        signs = 0
        while not over.wait(lease / 4):
            signs += 1
            create_new(fs, turn.file(f"-alive-{signs:06d}"))

    alive = threading.Thread(target=stay_alive, daemon=True)
    alive.start()
    try:
        yield turn
    finally:
        over.set()
        alive.join()
        create_new(fs, turn.file("-done"))
