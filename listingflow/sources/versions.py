"""Which folders hold a table's current rows, changed in one step.

Parquet folders cannot be replaced at once: while new rows are written over old ones, readers find neither.
So rows are written to a folder beside the old one, and a numbered entry then names the folders that count.
An entry is created once and never changed. Of two writers that want the same number, one fails and tries
again on what the other wrote, so no change is lost.

Folders that no longer count are kept until the change after next, for those who still read them. Then they are
written over, so a table takes the room of three at most.
"""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from listingflow.sources.files import create_once, first_line, names_in

#: Spark's readers pass over names that begin like this.
ENTRIES = "_versions"


class Entries:
    """The numbered entries below ``path``; the last one holds."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = f"{path.rstrip('/')}/{ENTRIES}"

    def _last(self) -> tuple[int, dict | None]:
        names = [n for n in names_in(self.spark, self.folder) if n.isdigit()]
        return (int(names[-1]), json.loads(first_line(self.spark, f"{self.folder}/{names[-1]}"))) if names else (-1, None)

    def read(self) -> dict | None:
        """The last entry, or None if there is none."""
        return self._last()[1]

    def change(self, update: Callable[[dict | None], dict]) -> dict:
        """Write ``update`` of the last entry as the next one, and return it; ``update`` may be called again."""
        while True:
            number, entry = self._last()
            changed = update(entry)
            if create_once(self.spark, f"{self.folder}/{number + 1:020d}", json.dumps(changed)):
                return changed


class Folders:
    """The folders of a table at ``path``: those read, and spare ones for the next change."""

    def __init__(self, spark: SparkSession, path: str, first: list[str] = []) -> None:
        self.path = path.rstrip("/")
        self.entries = Entries(spark, path)
        self.first = {"read": list(first), "left": [], "spare": []}

    def read(self) -> list[str]:
        """Names of the folders that hold the rows."""
        return (self.entries.read() or self.first)["read"]

    def reserve(self) -> str:
        """The name of a folder that no one else reads or writes; what it holds may be written over."""
        fresh = f"rows-{uuid.uuid4().hex}"

        def taken(entry: dict | None) -> dict:
            entry = entry or self.first
            return entry | {"spare": entry["spare"][1:], "taken": (entry["spare"] or [fresh])[0]}

        return self.entries.change(taken)["taken"]

    def reserve_unread(self) -> list[str]:
        """The names of all folders with earlier rows, reserved like one by ``reserve``."""
        def taken(entry: dict | None) -> dict:
            entry = entry or self.first
            return entry | {"left": [], "spare": [], "taken": entry["left"] + entry["spare"]}

        return self.entries.change(taken)["taken"]

    def give_back(self, name: str) -> None:
        """Let the next change use a reserved folder that holds nothing of worth."""
        self.entries.change(lambda entry: entry | {"spare": entry["spare"] + [name]})

    def switch(self, read: Callable[[list[str]], list[str]]) -> list[str]:
        """Read other folders from now on, as ``read`` makes them from the present ones; returns them."""
        def switched(entry: dict | None) -> dict:
            entry = entry or self.first
            now = read(entry["read"])
            out = [name for name in entry["read"] if name not in now]
            return entry | {"read": now, "left": out or entry["left"], "spare": entry["spare"] + (entry["left"] if out else [])}

        return self.entries.change(switched)["read"]
