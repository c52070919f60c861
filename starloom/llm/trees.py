"""Fitted tree ensembles as plain data, so that they can be applied without a model object."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A leaf has a value; an inner node sends features up to the threshold left, others right."""

    value: float = 0.0
    feature: int = -1
    threshold: float = 0.0
    left: Node | None = None
    right: Node | None = None


def read_tree(java_node, share_of_class: int | None = None) -> Node:
    """Copy a fitted tree; leaves hold their prediction or the share of one class."""
    if java_node.subtreeDepth() == 0:
        if share_of_class is None:
            return Node(value=float(java_node.prediction()))
        counts = list(java_node.impurityStats().stats())
        return Node(value=counts[share_of_class] / max(sum(counts), 1e-12))
    split = java_node.split()
    return Node(feature=split.featureIndex(), threshold=split.threshold(),
                left=read_tree(java_node.leftChild(), share_of_class),
                right=read_tree(java_node.rightChild(), share_of_class))


def tree_column(node: Node, features: list[Column]) -> Column:
    """The tree's value as a column of nested conditions."""
    if node.left is None:
        return F.lit(node.value)
    return F.when(features[node.feature] <= node.threshold, tree_column(node.left, features)).otherwise(
        tree_column(node.right, features))


def tree_values(node: Node, features: np.ndarray) -> np.ndarray:
    """The tree's value for every row of a feature matrix."""
    if node.left is None:
        return np.full(len(features), node.value)
    left = features[:, node.feature] <= node.threshold
    out = np.empty(len(features))
    out[left] = tree_values(node.left, features[left])
    out[~left] = tree_values(node.right, features[~left])
    return out
