"""Versioned model storage in the warehouse. Each save creates a numbered folder, and the latest version is active."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel

from tapehouse.errors import MissingInput
from tapehouse.folders import Folder
from tapehouse.sinks.warehouse import Warehouse


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a new version of a model. If the write fails partway, the previous version stays active."""
    folder = Folder(warehouse.spark, warehouse.model_folder(name))
    temp_name = f"_draft-{uuid.uuid4().hex}"
    model.write().session(warehouse.spark).save(f"{folder.path}/{temp_name}")
    folder.reveal(temp_name, f"{max(map(int, folder.names()), default=0) + 1:06d}")


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest version of the model saved under `name`."""
    folder = Folder(warehouse.spark, warehouse.model_folder(name))
    versions = folder.names()
    if not versions:
        raise MissingInput(f"No model {name} has been saved in {warehouse.root}")
    return (
        PipelineModel.read()
        .session(warehouse.spark)
        .load(f"{folder.path}/{versions[-1]}")
    )
