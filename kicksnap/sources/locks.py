"""One writer at a time for the tables below a folder.

Whoever writes takes the next number by creating ``<folder>/_writers/<number>``, which only one can do.
The file names the writer and the time until which it may write.  A writer that is done adds
``<number>.released``; one that stopped is followed by another once its time is over.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from kicksnap.sources.folders import create_file, file_names, read_file

HOURS = 12.0
"""How long a writer holds its tables unless it is done sooner."""


class TablesBusyError(RuntimeError):
    """Another run is writing the tables, or has taken them over."""


@dataclass(frozen=True)
class Writer:
    spark: SparkSession
    folder: str
    number: int

    def check(self) -> None:
        """Raise if another writer has followed, as it may once this one's time is over."""
        last = _last_number(self.spark, self.folder)
        if last != self.number:
            raise TablesBusyError(f"writer {self.number} of {self.folder} was too slow: writer {last} has taken over")


def _last_number(spark: SparkSession, folder: str) -> int:
    return max((int(n) for n in file_names(spark, f"{folder}/_writers") if n.isdigit()), default=0)


def _check_free(spark: SparkSession, folder: str, last: int) -> None:
    path = f"{folder}/_writers/{last}"
    if not last or f"{last}.released" in file_names(spark, f"{folder}/_writers"):
        return
    text, written = read_file(spark, path)
    # a writer that stopped right after taking the number has left no text
    held = json.loads(text) if text else {"owner": "an unnamed writer", "until": written + HOURS * 3600}
    if time.time() < held["until"]:
        until = time.strftime("%Y-%m-%d %H:%M:%S UTC", time.gmtime(held["until"]))
        raise TablesBusyError(f"{folder} is being written by {held['owner']}, until {until} at the latest ({path})")


def take_tables(spark: SparkSession, folder: str, hours: float = HOURS) -> Writer:
    """Become the writer of the tables below ``folder`` for at most ``hours``.  Raises TablesBusyError if
    another run is."""
    last = _last_number(spark, folder)
    _check_free(spark, folder, last)
    owner = f"{spark.sparkContext.sparkUser()}, application {spark.sparkContext.applicationId}"
    path = f"{folder}/_writers/{last + 1}"
    try:
        create_file(spark, path, json.dumps({"owner": owner, "until": time.time() + hours * 3600}))
    except FileExistsError as error:
        raise TablesBusyError(f"another run has just begun to write {folder} ({path})") from error
    return Writer(spark, folder, last + 1)


@contextmanager
def sole_writer(spark: SparkSession, folder: str, hours: float = HOURS) -> Iterator[Writer]:
    """``take_tables``, and let others have them when done."""
    writer = take_tables(spark, folder, hours)
    try:
        yield writer
    finally:
        create_file(spark, f"{folder}/_writers/{writer.number}.released")
