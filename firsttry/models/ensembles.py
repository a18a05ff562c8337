"""Grown trees as MLlib models, in which form they are saved, and as *rules* to score by."""

import json
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.util import MLReadable
from pyspark.sql import SparkSession

from firsttry.models.tree_tasks import N_BINS
from firsttry.operators.reshape import create_small_df
from firsttry.sources import files
from firsttry.sources.scratch import make_scratch_folder

TREE_CLASS = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
# Squared targets are not summed, as neither splits nor importances need a node's own impurity.
NODE_DATA_SQL = """struct(
    id,
    total / weight AS prediction,
    double('NaN') AS impurity,
    array(weight, total, double('NaN')) AS impurityStats,
    bigint(weight) AS rawCount,
    if(left = id, -1D, gain / weight) AS gain,
    if(left = id, -1, left) AS leftChild,
    if(left = id, -1, left + 1) AS rightChild,
    struct(
        if(left = id, -1, feature) AS featureIndex,
        if(left = id, array(), array(threshold)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""
SAVED_RULE_EXPRESSIONS = {
    "feature": "greatest(split.featureIndex, 0)",
    "threshold": "nvl(get(split.leftCategoriesOrThreshold, 0), 0D)",
    "left": "if(leftChild < 0, id, leftChild)",
    "right": "if(rightChild < 0, id, rightChild)",
    "value": "prediction",
    "gain": "if(leftChild < 0, 0D, gain * impurityStats[0])",
}

# A tree's nodes, as an array under each of those names.
TreeRules = dict[str, np.ndarray]


def to_tree_rules(cuts: Mapping[str, np.ndarray], nodes: np.ndarray) -> TreeRules:
    """The rules of a grown tree."""
    return {
        "feature": nodes["feature"].copy(),
        "threshold": _get_split_thresholds(cuts, nodes),
        "left": nodes["left"].copy(),
        "right": nodes["left"] + (nodes["bin"] < N_BINS),
        "value": nodes["total"] / nodes["weight"],
        "gain": nodes["gain"].copy(),
    }


def read_rules(spark: SparkSession, path: str) -> list[TreeRules]:
    """The rules of each tree of a saved MLlib ensemble."""
    saved = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    columns = (f"{value} AS `{name}`" for name, value in SAVED_RULE_EXPRESSIONS.items())
    trees = (
        saved.selectExpr("treeID", "id", *columns).toArrow().sort_by("id").to_pandas()
    )
    return [
        {name: t[name].to_numpy() for name in SAVED_RULE_EXPRESSIONS}
        for _, t in trees.groupby("treeID")
    ]


def to_mllib_model[M: MLReadable](
    spark: SparkSession,
    kind: type[M],
    cuts: Mapping[str, np.ndarray],
    trees: Sequence[np.ndarray],
    weights: Sequence[float],
    **params,
) -> M:
    """An ensemble of the given ``kind`` and ``params`` that holds the trees."""
    path = make_scratch_folder(spark)
    write_model(spark, path, kind, cuts, trees, weights, **params)
    return kind.load(path)


def write_model(
    spark: SparkSession,
    path: str,
    kind: type[MLReadable],
    cuts: Mapping[str, np.ndarray],
    trees: Sequence[np.ndarray],
    weights: Sequence[float],
    **params,
) -> None:
    """Save the trees as an ensemble that ``kind`` can load."""

    def describe(class_name: str, uid: str, settings: dict) -> str:
        identity = {
            "class": class_name,
            "uid": uid,
            "sparkVersion": spark.version,
            "timestamp": 0,
        }
        maps = {"paramMap": {"impurity": "variance", **settings}, "defaultParamMap": {}}
        return json.dumps(
            identity | maps | {"numFeatures": len(cuts), "numTrees": len(trees)}
        )

    nodes = np.concatenate(trees)
    sizes = [len(tree) for tree in trees]
    columns = {
        "treeID": np.arange(len(trees), dtype=np.int32).repeat(sizes),
        "id": np.concatenate([np.arange(size, dtype=np.int32) for size in sizes]),
        "feature": nodes["feature"].astype(np.int32),
        "threshold": _get_split_thresholds(cuts, nodes),
        **{name: nodes[name].copy() for name in ("left", "weight", "total", "gain")},
    }
    members = [
        (at, describe(TREE_CLASS, f"tree_{at}", {}), w) for at, w in enumerate(weights)
    ]
    tables = {
        "data": spark.createDataFrame(pa.table(columns)).selectExpr(
            "treeID", NODE_DATA_SQL
        ),
        "treesMetadata": create_small_df(
            spark, members, "treeID int, metadata string, weights double"
        ),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{path}/{name}")
    class_name = (
        f"{kind.__module__.replace('pyspark', 'org.apache.spark')}.{kind.__name__}"
    )
    description = describe(class_name, kind.__name__, params)
    files.write_text(spark, f"{path}/metadata/part-00000", description)


def _get_split_thresholds(
    cuts: Mapping[str, np.ndarray], nodes: np.ndarray
) -> np.ndarray:
    edges = np.array(
        [np.pad(edges, (0, N_BINS + 1 - len(edges))) for edges in cuts.values()]
    )
    return edges[nodes["feature"], nodes["bin"]]
