"""Hours claimed by recording runs, so that runs which overlap never record one hour twice."""

from __future__ import annotations

import os
import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from usagebook.sources.store import FINISHED, fs_path, path_exists


class HourTaken(RuntimeError):
    """Another run has taken over an hour that this run was recording."""


class HourClaims:
    """Claims as files of a shared folder, one for each hour and turn, that name the run in them.

    A file can be created once, so of all runs that want an hour one gets it; this holds on file
    systems that create files atomically, as HDFS does. A run that died keeps its hours for ``lease``
    seconds; then another may take the next turn. A run that was only slow finds the later turn before
    it finishes, and fails instead.
    """

    def __init__(self, spark: SparkSession, folder: str, lease: int = 3600):
        self.spark, self.folder, self.lease = spark, folder, lease

    def _path(self, hour: int, turn: int) -> str:
        return os.path.join(self.folder, f"hour-{hour}-{turn}")

    def _last_turns(self) -> dict[int, tuple[int, float]]:
        """For each claimed hour its last turn and when that was taken."""
        fs, path = fs_path(self.spark, self.folder)
        turns: dict[int, tuple[int, float]] = {}
        for status in fs.listStatus(path) if fs.exists(path) else []:
            hour, turn = map(int, status.getPath().getName().split("-")[1:])
            turns[hour] = max(turns.get(hour, (-1, 0)), (turn, status.getModificationTime() / 1000))
        return turns

    def _owner(self, hour: int, turn: int) -> str:
        fs, path = fs_path(self.spark, self._path(hour, turn))
        stream = fs.open(path)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _create(self, hour: int, turn: int, run: str) -> bool:
        fs, path = fs_path(self.spark, self._path(hour, turn))
        try:
            stream = fs.create(path, False)
        except Py4JJavaError as error:
            if "AlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise
        stream.write(bytearray(run, "utf-8"))
        stream.close()
        return True

    def take(self, hours: list[int], run: str) -> list[int]:
        """The epoch ``hours`` that ``run`` may record: those that no other run has recorded or is recording."""
        turns, ours = self._last_turns(), []
        for hour in hours:
            turn, since = turns.get(hour, (-1, 0.0))
            if turn >= 0:
                owner = self._owner(hour, turn)
                if time.time() - since < self.lease or owner and path_exists(self.spark, os.path.join(owner, FINISHED)):
                    continue
            if self._create(hour, turn + 1, run):
                ours.append(hour)
        return ours

    def check(self, run: str) -> None:
        """Fail if another run has taken over one of this run's hours."""
        turns = self._last_turns()
        lost = [hour for hour, (turn, _) in turns.items() if turn and self._owner(hour, turn) != run
                and any(self._owner(hour, t) == run for t in range(turn))]
        if lost:
            raise HourTaken(f"hours taken over by another run: {sorted(lost)}")
