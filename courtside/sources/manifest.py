"""Committed states of a folder of tables.

A state lists, for every table, the data folders that make it up.  Each state is
a small JSON file ``_states/<number>.json``; the highest number is the current
state.  Data folders are written first and never changed, so publishing the next
file is the one step that makes all of a change visible, and a job that dies
before leaves nothing that anyone reads.

The file is written under another name and then renamed, which fails if the
number is taken.  On object stores without such a rename, let one job at a time
write to a warehouse.
"""

from __future__ import annotations

import json
import threading
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

FOLDER = "_states"
#: Local file systems replace a file that exists, so jobs of one driver take turns.
_TURN = threading.Lock()


@dataclass(frozen=True)
class State:
    """Tables and their data folders (relative to the root), and the number of the state that lists them."""

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)


def _open(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def subfolders(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Name and modification time (milliseconds) of each entry of a folder; none if it does not exist."""
    jpath, fs = _open(spark, path)
    if not fs.exists(jpath):
        return []
    return [(s.getPath().getName(), s.getModificationTime()) for s in fs.listStatus(jpath)]


def state_numbers(spark: SparkSession, root: str) -> list[int]:
    names = [name.removesuffix(".json") for name, _ in subfolders(spark, f"{root}/{FOLDER}") if name.endswith(".json")]
    return sorted(int(name) for name in names if name.isdigit())


def read_state(spark: SparkSession, root: str, number: int | None = None) -> State:
    """The current state, or an earlier one; an empty state if nothing was ever published."""
    if number is None:
        number = max(state_numbers(spark, root), default=0)
    if not number:
        return State()
    jpath, fs = _open(spark, f"{root}/{FOLDER}/{number:012d}.json")
    stream = fs.open(jpath)
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return State(number, json.loads(text))


def publish(spark: SparkSession, root: str, state: State) -> bool:
    """Make ``state`` the current one; False if its number is taken by now."""
    draft, fs = _open(spark, f"{root}/{FOLDER}/.{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, True)
    stream.write(bytearray(json.dumps(state.tables, indent=1), "utf-8"))
    stream.close()
    target, _ = _open(spark, f"{root}/{FOLDER}/{state.number:012d}.json")
    with _TURN:
        done = not fs.exists(target) and fs.rename(draft, target)
    if not done:
        fs.delete(draft, False)
    return done
