"""Numbered entries in a shared folder: what runs agree on when several work at once.

An entry is a small JSON file. It is created whole, and only if its number is still free, so of two runs
that add the same number one fails and can look again. The folder must lie on a file system
that refuses to create or rename to a file that exists, as HDFS and local or network disks do.
"""

from __future__ import annotations

import json
import os
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

from ledgerline.sources.snapshots import file_system, list_names

# Entries of one sub-folder, so that a listing stays short however many there are.
_PER_FOLDER = 1000
# Scheme of local and mounted disks, whose renames replace what exists.
LOCAL = "file"


class CommitLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @cached_property
    def _disk(self) -> str | None:
        """The log's folder as Python names it, if it is on a local or mounted disk.

        Hadoop starts a process for every file it creates there, which takes far longer than writing an entry.
        """
        fs, path = file_system(self.spark, self.path)
        return fs.makeQualified(path).toUri().getPath() if fs.getUri().getScheme() == LOCAL else None

    def _entry(self, number: int) -> str:
        return f"{number // _PER_FOLDER:09d}/{number:012d}.json"

    def _read(self, number: int) -> dict:
        if self._disk:
            with open(f"{self._disk}/{self._entry(number)}", encoding="utf-8") as file:
                return json.load(file)
        fs, path = file_system(self.spark, f"{self.path}/{self._entry(number)}")
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def _names(self, folder: str = "") -> list[str]:
        if not self._disk:
            return list_names(self.spark, f"{self.path}/{folder}")
        try:
            return sorted(os.listdir(f"{self._disk}/{folder}"))
        except FileNotFoundError:
            return []

    def _folders(self) -> list[str]:
        return [name for name in self._names() if name.isdigit()]

    def _numbers(self, folder: str) -> list[int]:
        return sorted(int(name[:-5]) for name in self._names(folder) if name.endswith(".json") and name[0] != ".")

    def last(self) -> tuple[int, dict]:
        """Number and value of the newest entry; 0 and an empty value if there is none."""
        for folder in reversed(self._folders()):  # the newest folder may hold only a draft yet
            if numbers := self._numbers(folder):
                return numbers[-1], self._read(numbers[-1])
        return 0, {}

    def since(self, number: int = 0) -> list[tuple[int, dict]]:
        """Entries with a higher number, in order."""
        folders = [f for f in self._folders() if int(f) >= number // _PER_FOLDER]
        return [(n, self._read(n)) for f in folders for n in self._numbers(f) if n > number]

    def append(self, value: dict, after: int) -> bool:
        """Add entry ``after + 1``; False if another run has added it already."""
        target, data = f"{self._disk or self.path}/{self._entry(after + 1)}", json.dumps(value)
        folder, name = target.rsplit("/", 1)
        draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
        return self._link(data, draft, target) if self._disk else self._rename(data, draft, target)

    @staticmethod
    def _link(data: str, draft: str, target: str) -> bool:
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(draft, "x", encoding="utf-8") as file:
            file.write(data)
        try:
            os.link(draft, target)
        except FileExistsError:
            return False
        finally:
            os.remove(draft)
        return True

    def _rename(self, data: str, draft_name: str, target: str) -> bool:
        fs, draft = file_system(self.spark, draft_name)
        stream = fs.create(draft, False)
        stream.write(bytearray(data.encode()))
        stream.close()
        try:
            return self._publish(fs, draft, target)
        finally:
            fs.delete(draft, False)

    def _publish(self, fs, draft, target: str) -> bool:
        final = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        options = gateway.new_array(rename, 0)
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        try:
            context.rename(draft, final, options)
        except Exception:
            if fs.exists(final):
                return False
            raise
        return True

    def update(self, change: Callable[[dict], dict | None]) -> dict:
        """Add ``change(newest value)``, again from the new value if another run was faster; None adds nothing."""
        while True:
            number, value = self.last()
            new = change(value)
            if new is None:
                return value
            if self.append(new, number):
                return new

    @contextmanager
    def claim(self, patience: float = 60.0) -> Iterator[None]:
        """Hold the log's claim, which one run has at a time; others wait for it.

        The holder touches its entry now and then. If it stops doing so for ``patience`` seconds, it was
        lost, and the next run takes over.
        """
        run, seen, since = uuid.uuid4().hex, None, time.monotonic()
        while True:
            number, value = self.last()
            state = (number, self._touched(number) if value.get("run") else 0)
            if state != seen:
                seen, since = state, time.monotonic()
            if (not value.get("run") or time.monotonic() - since > patience) and self.append({"run": run}, number):
                break
            time.sleep(0.2)
        done = threading.Event()
        touching = threading.Thread(target=self._keep, args=(number + 1, patience / 5, done), daemon=True)
        touching.start()
        try:
            yield
        finally:
            done.set()
            touching.join()
            self.append({"run": None}, number + 1)

    def _touched(self, number: int) -> int:
        fs, path = file_system(self.spark, f"{self.path}/{self._entry(number)}")
        return fs.getFileStatus(path).getModificationTime()

    def _keep(self, number: int, seconds: float, done: threading.Event) -> None:
        fs, path = file_system(self.spark, f"{self.path}/{self._entry(number)}")
        while not done.wait(seconds):
            fs.setTimes(path, int(time.time() * 1000), -1)
