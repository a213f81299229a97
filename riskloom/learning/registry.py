"""A registry that stores models and tracks which one is active."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from riskloom.learning.model import INPUTS_FILE, RiskModel
from riskloom.sources.folders import Folder


@dataclass(frozen=True)
class ModelRegistry:
    """Stores immutable named models and an append-only ledger of the published ones.

    A model is published only after it is fully saved, so an interrupted job never leaves a
    partially written model active.
    """

    folder: Folder

    def published(self) -> list[str]:
        """Return the published model names in order; the last is the active model."""
        names: list[str] = []
        while (
            entry := self.folder.finished_json(f"ledger/{len(names)}.json")
        ) is not None:
            names.append(entry["model"])
        return names

    def publish(self, name: str) -> None:
        if name not in (names := self.published()):
            self.folder.write_json(f"ledger/{len(names)}.json", {"model": name})

    def obtain(self, name: str, fit: Callable[[], RiskModel]) -> RiskModel:
        """Load a model, fitting and saving it first if no complete copy exists."""
        if self.place_of(name).finished_json(INPUTS_FILE) is None:
            fit().save(self.place_of(name))
        return RiskModel.load(self.place_of(name))

    def place_of(self, name: str) -> Folder:
        return self.folder / "models" / name


def resolve_model_folder(folder: Folder) -> Folder:
    """Return a registry's active model folder, or ``folder`` itself if nothing is published."""
    registry = ModelRegistry(folder)
    names = registry.published()
    return registry.place_of(names[-1]) if names else folder
