"""Fitted Spark ML trees as plain rules, usable as columns or inside a task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """``below`` applies where the feature is at most ``threshold``, else ``above``."""

    feature: int
    threshold: float
    below: Split | float
    above: Split | float


def rules(tree) -> Split | float:
    """The splits of a fitted decision tree with continuous features; leaves hold its prediction."""

    def read(node) -> Split | float:
        if "Leaf" in node.getClass().getSimpleName():
            return float(node.prediction())
        split = node.split()
        return Split(split.featureIndex(), split.threshold(), read(node.leftChild()), read(node.rightChild()))

    return read(tree._java_obj.rootNode())


def as_column(tree: Split | float, feature: Callable[[int], Column]) -> Column:
    """The tree's prediction as a nested condition over feature columns."""
    if not isinstance(tree, Split):
        return F.lit(tree)
    below, above = as_column(tree.below, feature), as_column(tree.above, feature)
    return F.when(feature(tree.feature) <= tree.threshold, below).otherwise(above)


def predict(tree: Split | float, features: Sequence[float]) -> float:
    """The tree's prediction for one row of features."""
    while hasattr(tree, "feature"):
        tree = tree.below if features[tree.feature] <= tree.threshold else tree.above
    return tree
