"""Registry of the fourteen models under comparison and their hyperparameters."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firsttry.models.baselines import ConstantModel, fit_bagged_mean, fit_mean
from firsttry.models.boosting import fit_adaboost, fit_boosted_trees
from firsttry.models.forest import fit_forest
from firsttry.models.full_trees import BaggedTrees, fit_decision_tree
from firsttry.models.logistic import fit_logistic
from firsttry.models.neighbours import fit_bagged_neighbours, fit_neighbours
from firsttry.models.network import fit_network
from firsttry.models.training import DEFAULT_SEED, Model, TrainingSet


@dataclass(frozen=True)
class ThresholdClassifier:
    """Predicts 1 if the wrapped model's probability exceeds 0.5, otherwise 0."""

    model: Model

    def predict(self, df: DataFrame) -> DataFrame:
        return self.model.predict(df).withColumn(
            "prediction", expr("double(prediction > 0.5)")
        )


@dataclass(frozen=True)
class Recipe:
    """A model's fit function, hyperparameters and output type: a 0/1 ``label`` or a ``score``.

    A label model's RMSE is the square root of its error rate, and tends to exceed a score model's.
    """

    output_kind: Literal["label", "score"]
    learner: Callable[..., Model]
    settings: dict = field(default_factory=dict)

    def fit(self, training: TrainingSet, seed: int = DEFAULT_SEED) -> Model:
        """Fit the model, falling back to a constant for single-class data (null if empty)."""
        if not training.has_both_labels:
            return ConstantModel(training.mean_label)
        model = self.learner(training, seed, **self.settings)
        return ThresholdClassifier(model) if self.output_kind == "label" else model

    def as_score(self) -> "Recipe":
        """Return a copy whose model outputs probabilities instead of hard labels."""
        return replace(self, output_kind="score")


# The slowest models to fit are listed first so that a comparison schedules them first.
MODELS = {
    "gradient_boosting": Recipe(
        "label",
        fit_boosted_trees,
        {"n_rounds": 200, "learning_rate": 0.1, "max_depth": 3},
    ),
    "boosted_deep": Recipe(
        "label",
        fit_boosted_trees,
        {"n_rounds": 100, "learning_rate": 0.3, "max_depth": 6},
    ),
    "boosted_leafwise": Recipe(
        "label",
        fit_boosted_trees,
        {
            "n_rounds": 100,
            "learning_rate": 0.1,
            "max_depth": 5,
            "max_leaves": 31,
            "min_leaf": 20,
        },
    ),
    "adaboost": Recipe("score", fit_adaboost, {"n_rounds": 50, "max_depth": 3}),
    "decision_tree": Recipe("label", fit_decision_tree),
    "bagged_trees": Recipe("score", BaggedTrees, {"n_trees": 100, "vote": True}),
    "random_forest": Recipe("score", BaggedTrees, {"n_trees": 100, "vote": False}),
    "random_forest_tuned": Recipe(
        "score", fit_forest, {"n_trees": 170, "max_depth": 15, "max_leaves": 900}
    ),
    "neural_network": Recipe("score", fit_network, {"hidden": (100, 5, 100)}),
    "logistic": Recipe("label", fit_logistic),
    "knn": Recipe("score", fit_neighbours, {"k": 5}),
    "bagged_knn": Recipe("score", fit_bagged_neighbours, {"k": 5, "n_bags": 100}),
    "mean": Recipe("score", fit_mean),
    "bagged_mean": Recipe("score", fit_bagged_mean, {"n_bags": 100}),
}

# The model used to predict missing labels.
FINAL_MODEL = MODELS["random_forest_tuned"]
