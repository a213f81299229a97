"""Persistence for fitted corpus models, so later batches are scored by the same model."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, Protocol, TypeVar

from pyspark.sql import SparkSession

from riskloom.sources.folders import Folder

Model = TypeVar("Model", bound="Saveable")


class Saveable(Protocol):
    """A model that can be fully serialised to JSON."""

    def to_json(self) -> dict[str, Any]: ...

    @classmethod
    def from_json(cls: type[Model], payload: dict[str, Any]) -> Model: ...


def load_or_fit(
    spark: SparkSession,
    model_dir: str | None,
    model_cls: type[Model],
    fit: Callable[[], Model],
) -> Model:
    """Load a ``model_cls`` model from ``model_dir``, or fit and save one if it is missing.

    A partially written file counts as missing. If ``model_dir`` is None, nothing is read or saved.
    """
    if model_dir is None:
        return fit()
    folder = Folder(spark, model_dir)
    file_name = f"{model_cls.__name__}.json"
    if (payload := folder.finished_json(file_name)) is not None:
        return model_cls.from_json(payload)
    model = fit()
    folder.write_json(file_name, model.to_json())
    return model
