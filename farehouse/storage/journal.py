"""Durable progress log: a folder of numbered JSON entries, the latest being the current state."""

import json
from typing import Any

from farehouse.storage.files import Location


class ConcurrentChangeError(RuntimeError):
    """Raised when another job has modified the target since this job opened it."""


def _file_name(number: int) -> str:
    return f"{number:010d}.json"


class Journal:
    """An append-only log, reflecting its state when opened plus this instance's own writes."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.length = 0
        self.latest: dict[str, Any] = {}
        if entries := [name for name in folder.names() if name.endswith(".json")]:
            self._read(int(max(entries).removesuffix(".json")))

    def catch_up(self) -> None:
        """Load entries appended by other jobs, without listing the folder again."""
        while (self.folder / _file_name(self.length + 1)).exists():
            self._read(self.length + 1)

    def add(self, entry: dict[str, Any]) -> None:
        """Append an entry. Raise ``ConcurrentChangeError`` if another job has used its number."""
        try:
            self.folder.add_file(_file_name(self.length + 1), json.dumps(entry))
        except FileExistsError as exc:
            raise ConcurrentChangeError(f"another job has written {exc}") from None
        self.length, self.latest = self.length + 1, entry

    def entry(self, number: int) -> dict[str, Any]:
        """Read an entry by its 1-based sequence number."""
        return json.loads((self.folder / _file_name(number)).read_text())

    def added_at(self, number: int) -> float:
        """Return the time an entry was appended, in epoch seconds."""
        return (self.folder / _file_name(number)).modified_at()

    def _read(self, number: int) -> None:
        self.length, self.latest = number, self.entry(number)
