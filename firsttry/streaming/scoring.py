"""Streaming feature encoding and scoring, using models previously fitted on a training log."""

from functools import cached_property

from pyspark.sql import DataFrame

from firsttry.features.encoder import FeatureEncoder
from firsttry.models.scorer import StepScorer
from firsttry.schema import COMPLETED_SCHEMA, FEATURE_SCHEMA
from firsttry.sources.outputs import OutputFolder, OutputVersion
from firsttry.streaming.tables import VersionedTable


class ModelBackedTable(VersionedTable):
    """An append-only table stored alongside its model, so that restarts load the same model."""

    MODEL: type[FeatureEncoder] | type[StepScorer]
    SCHEMA: str

    def seed(self, train_df: DataFrame) -> None:
        """Fit and save the model. Does nothing if the table already has one."""
        if self._model_folder.latest() is None:
            with self._model_folder.new_version() as version:
                self.MODEL.fit(train_df).save(version)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(
            *self.folder.paths_of("rows")
        )

    @cached_property
    def model(self) -> FeatureEncoder | StepScorer:
        return self.MODEL.load(
            self._model_folder.require("model; seed it with a train log first")
        )

    @property
    def _model_folder(self) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.path}/model")


class StreamedFeatures(ModelBackedTable):
    """Features for incoming steps. Encodings come from training data, so steps are independent."""

    MODEL = FeatureEncoder
    SCHEMA = FEATURE_SCHEMA

    def _write(self, batch_df: DataFrame, version: OutputVersion) -> None:
        version.write("rows", self.model.transform(batch_df))


class CompletedSteps(ModelBackedTable):
    """Incoming steps, with missing labels predicted by the final random forest model."""

    MODEL = StepScorer
    SCHEMA = f"{COMPLETED_SCHEMA}, given_cfa int"

    def _write(self, batch_df: DataFrame, version: OutputVersion) -> None:
        version.write("rows", self.model.complete_labels(batch_df))
