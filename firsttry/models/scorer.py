"""A scoring pipeline for raw steps that can be saved and loaded."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lit

from firsttry.features.encoder import FeatureEncoder
from firsttry.features.keys import CATEGORIES
from firsttry.functions.labels import label_or_prediction
from firsttry.models.baselines import ConstantModel
from firsttry.models.catalog import FINAL_MODEL, Recipe
from firsttry.models.forest import Forest
from firsttry.models.training import DEFAULT_SEED, TrainingSet, filter_labelled_rows
from firsttry.schema import FEATURES
from firsttry.sources.outputs import OutputVersion
from firsttry.sources.scratch import materialize


@dataclass(frozen=True)
class StepScorer:
    """A fitted feature encoder and model, with the training means used to impute null features.

    ``n_train`` and ``mean_label`` describe the rows that the model was fitted on.
    """

    encoder: FeatureEncoder
    model: Forest | ConstantModel
    feature_means: dict[str, float]
    n_train: int | None
    mean_label: float | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, recipe: Recipe = FINAL_MODEL, seed: int = DEFAULT_SEED
    ) -> "StepScorer":
        """Fit the encoder and model using only the training log."""
        encoder = FeatureEncoder.fit(train_df)
        return cls.fit_features(
            encoder, materialize(encoder.transform(train_df)), recipe, seed
        )

    @classmethod
    def fit_features(
        cls,
        encoder: FeatureEncoder,
        features: DataFrame,
        recipe: Recipe = FINAL_MODEL,
        seed: int = DEFAULT_SEED,
    ) -> "StepScorer":
        """Fit the model on training features already produced by ``encoder``."""
        training = TrainingSet(features)
        (means,) = training.feature_statistics("avg")
        feature_means = {
            name: mean or 0.0 for name, mean in zip(FEATURES, means, strict=True)
        }
        model = recipe.fit(training, seed)
        return cls(encoder, model, feature_means, training.n_rows, training.mean_label)

    @classmethod
    def load(cls, version: OutputVersion) -> "StepScorer":
        metadata = version.read_note("scorer")
        model = (
            ConstantModel(metadata["constant"])
            if "constant" in metadata
            else Forest.load(version)
        )
        train_stats = metadata.get("n_train"), metadata.get("mean_label")
        return cls(
            FeatureEncoder.load(version), model, metadata["feature_means"], *train_stats
        )

    def save(self, version: OutputVersion) -> None:
        self.encoder.save(version)
        metadata = {
            name: getattr(self, name)
            for name in ("feature_means", "n_train", "mean_label")
        }
        if isinstance(self.model, ConstantModel):
            metadata["constant"] = self.model.value
        else:
            self.model.save(version)
        version.write_note("scorer", metadata)

    def score(self, steps_df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``n_unseen``, the step's number of out-of-vocabulary categories.

        The prediction is null for steps with a null feature.
        """
        prediction_sql = "if(is_complete, prediction, NULL) AS prediction"
        return self._predict(steps_df).selectExpr("step.*", "n_unseen", prediction_sql)

    def score_labelled(self, steps_df: DataFrame) -> DataFrame:
        """Return the features of complete, labelled steps with ``prediction`` and ``baseline``.

        The baseline is the mean training label, which a useful model must outperform.
        """
        scored_df = self.model.predict(
            filter_labelled_rows(self.encoder.transform(steps_df))
        )
        return scored_df.withColumn("baseline", lit(self.mean_label).cast("double"))

    def complete_labels(
        self, steps_df: DataFrame, observation: Observation | None = None
    ) -> DataFrame:
        """Fill missing ``cfa`` labels with predictions, keeping the originals in ``given_cfa``.

        Null features are imputed with their training means. In the same pass, ``observation``
        collects the ``rmse`` over labelled steps that have no null features.
        """
        scored_df = self._predict(steps_df)
        if observation is not None:
            error_sql = (
                "if(is_complete AND step.cfa IN (0, 1), prediction - step.cfa, NULL)"
            )
            scored_df = scored_df.observe(
                observation, expr(f"sqrt(avg(pow({error_sql}, 2))) AS rmse")
            )
        unpacked_df = scored_df.selectExpr(
            "step.*", "prediction", "step.cfa AS given_cfa"
        )
        return unpacked_df.withColumn("cfa", label_or_prediction("prediction")).drop(
            "prediction"
        )

    def _predict(self, steps_df: DataFrame) -> DataFrame:
        packed_df = steps_df.selectExpr("*", "struct(*) AS step")
        n_unseen_sql = " + ".join(
            f"int({self.encoder.is_unseen(name)})" for name in CATEGORIES
        )
        imputed_df = self.encoder.transform(packed_df, keep=["step"]).selectExpr(
            "step",
            f"{n_unseen_sql} AS n_unseen",
            f"{' AND '.join(f'{name} IS NOT NULL' for name in FEATURES)} AS is_complete",
            *(
                f"nvl({name}, {mean!r}D) AS {name}"
                for name, mean in self.feature_means.items()
            ),
        )
        return self.model.predict(imputed_df)
