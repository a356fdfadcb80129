"""Output folders whose files are replaced atomically by a single manifest update.

Tasks write to a new, hidden run folder, and the manifest is then updated to point to the new files.
Readers resolve paths through the manifest, so they see either the old files or the new ones, never a mix.
After the commit, single files are moved to their final names, and old files that the run did not rewrite
are moved to `REPLACED_FOLDER`. Files never tracked by the manifest are left alone, unless a run writes
one with the same name. Multipart files stay in the run folder and are read from there.
"""

import json
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from coinherit.filesystem import FileSystem

MANIFEST_FILE = "_files.json"
REPLACED_FOLDER = "_replaced"

# Multiple threads of a job may publish to the same folder concurrently.
_MANIFEST_LOCK = threading.RLock()


class OutputFolder:
    """A folder whose manifest records each file's path and series (a group of files replaced together)."""

    def __init__(self, files: FileSystem, folder: str):
        self._files = files
        self._folder = folder
        self._manifest = f"{folder}/{MANIFEST_FILE}"
        self._load()

    def _load(self) -> None:
        state = (
            json.loads(self._files.read(self._manifest))
            if self._files.exists(self._manifest)
            else {}
        )
        self._entries, self._retired = state.get("files", {}), state.get("retired", [])
        referenced_paths = [
            *self._retired,
            *self._entries,
            *(entry["place"] for entry in self._entries.values()),
        ]
        if any(
            {"", ".", ".."}.intersection(path.split("/")) for path in referenced_paths
        ):
            raise ValueError(f"{self._manifest} names a path outside its folder")

    def locate(self, name: str) -> str:
        """Return the current path of the named file."""
        relative_path = self._entries.get(name, {}).get("place", name)
        is_moved = relative_path == name or not self._files.exists(
            f"{self._folder}/{relative_path}"
        )
        return f"{self._folder}/{name if is_moved else relative_path}"

    def contents(self) -> list[str]:
        """Return the paths needed to read the folder's current contents."""
        if not self._retired and all(
            name == entry["place"] for name, entry in self._entries.items()
        ):
            return [self._folder]
        existing_names = {
            path.rsplit("/", 1)[1] for path in self._files.glob(self._folder, "[!._]*")
        }
        return [
            *map(
                self.locate,
                sorted(existing_names.difference(self._retired).union(self._entries)),
            )
        ]

    @contextmanager
    def new_run(self) -> Iterator[str]:
        """Yield the name of a new run folder, and delete the folder on exit unless the manifest references it."""
        self.settle()
        run = f"_run-{uuid.uuid4().hex}"
        try:
            yield run
        finally:
            if not any(
                entry["place"].startswith(run) for entry in self._entries.values()
            ):
                self._files.remove(f"{self._folder}/{run}")

    def publish(self, staged_paths: Mapping[str, str], series: str | None) -> None:
        """Commit staged files, replacing all files in `series`, or only same-named files if it is None."""
        with _MANIFEST_LOCK:
            self.settle()
            replaced = (
                name
                for name, entry in self._entries.items()
                if series and entry["series"] == series
            )
            self._retired = [name for name in replaced if name not in staged_paths]
            for name in self._retired:
                del self._entries[name]
            self._entries |= {
                name: {"place": path, "series": series}
                for name, path in staged_paths.items()
            }
            self._save()
            self._settle()

    def settle(self) -> None:
        """Reconcile the folder with its manifest. If interrupted, the next run resumes the work."""
        with _MANIFEST_LOCK:
            self._load()
            self._settle()

    def _settle(self) -> None:
        archive_folder = f"{self._folder}/{REPLACED_FOLDER}/{uuid.uuid4().hex}"
        changed = bool(self._retired)
        for name in self._retired:
            if self._files.exists(f"{self._folder}/{name}"):
                self._files.make_folder(archive_folder)
                self._files.move(f"{self._folder}/{name}", f"{archive_folder}/{name}")
        self._retired = []
        for name, entry in self._entries.items():
            staged_path = f"{self._folder}/{entry['place']}"
            if entry["place"] != name and not self._files.is_folder(staged_path):
                if self._files.exists(staged_path):
                    self._files.move(staged_path, f"{self._folder}/{name}")
                entry["place"], changed = name, True
        if changed:
            self._save()

    def _save(self) -> None:
        self._files.publish(
            self._manifest,
            json.dumps({"files": self._entries, "retired": self._retired}),
        )
