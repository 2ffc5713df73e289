"""Model registry. As with tables, each version is written to a new folder and the latest complete one is loaded."""

import uuid

from pyspark.ml import PipelineModel

from ledgerstar.errors import MissingTableError
from ledgerstar.sources.folder import Folder
from ledgerstar.sources.lake import Lake


def _list_model_versions(lake: Lake, name: str) -> tuple[Folder, list[str]]:
    folder = Folder(lake.spark, f"{lake.root}/models/{name}")
    return folder, [entry for entry in folder.names() if entry.endswith(".saved")]


def save_model(lake: Lake, name: str, model: PipelineModel) -> None:
    folder, versions = _list_model_versions(lake, name)
    version_dir = uuid.uuid4().hex
    model.save(f"{folder.path}/{version_dir}")
    folder.publish_text(f"{len(versions) + 1:08d}.saved", version_dir)


def load_model(lake: Lake, name: str) -> PipelineModel:
    folder, versions = _list_model_versions(lake, name)
    if not versions:
        raise MissingTableError(name, f"{lake.root}/models")
    return PipelineModel.load(f"{folder.path}/{folder.read_text(versions[-1])}")
