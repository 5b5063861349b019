"""Track the message fields added to a namespace's schema beyond the nine standard fields.

The fields are stored in the namespace's folder, so they outlive an in-memory catalog and need no
per-job configuration.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict

from ticksieve.sources.storage import Folder
from ticksieve.sources.wire import Field


class AddedFields:
    """A registry of added fields, stored as one numbered JSON file per schema upgrade."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def read(self) -> list[Field]:
        """Return all fields in the order they were added."""
        upgrades = map(self._folder.read_file, sorted(self._folder.names()))
        return [Field(**field) for upgrade in upgrades for field in json.loads(upgrade)]

    def extend(self, fields: Sequence[Field]) -> None:
        """Record ``fields`` atomically."""
        name = f"{len(self._folder.names()):06}.json"
        self._folder.write_file(
            f"_{name}", json.dumps(list(map(asdict, fields))).encode()
        )
        (self._folder / f"_{name}").move_to(self._folder / name)
