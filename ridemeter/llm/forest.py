"""Random forests trained with MLlib and scored with native column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_repeat, col, lit, when

from ridemeter.functions.lookup import array_literal
from ridemeter.session import cached, new_work_dir

NODE_SCHEMA = "struct<feature: int, threshold: double, below: int, above: int, probability: double>"


@dataclass(frozen=True)
class Forest:
    """Random forest stored as a flat list of nodes. Both child indices of a leaf point to the leaf itself."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load a binary classification forest with numeric features from an MLlib model directory."""
        rows = (
            spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
        )
        rows.sort(key=lambda row: (row.treeID, row.id))
        nodes, depths = [], [0] * len(rows)
        for node_idx, row in enumerate(rows):
            probability = 1 - row.impurityStats[0] / (sum(row.impurityStats) or 1)
            node = {
                "feature": 0,
                "threshold": 0.0,
                "below": node_idx,
                "above": node_idx,
                "probability": probability,
            }
            if row.leftChild >= 0:
                left = node_idx - row.id + row.leftChild
                right = node_idx - row.id + row.rightChild
                (threshold,) = row.split.leftCategoriesOrThreshold
                node |= {
                    "feature": row.split.featureIndex,
                    "threshold": threshold,
                    "below": left,
                    "above": right,
                }
                depths[left] = depths[right] = depths[node_idx] + 1
            nodes.append(node)
        return cls(
            nodes,
            [node_idx for node_idx, row in enumerate(rows) if row.id == 0],
            max(depths),
        )

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array, averaged over all trees."""
        nodes = array_literal(self.nodes, NODE_SCHEMA)

        def select_child(node_idx: Column, _: Column) -> Column:
            node = nodes[node_idx]
            is_below = features[node["feature"]] <= node["threshold"]
            return when(is_below, node["below"]).otherwise(node["above"])

        def add_tree_probability(acc: Column, root: Column) -> Column:
            leaf = aggregate(array_repeat(lit(0), self.depth), root, select_child)
            return acc + nodes[leaf]["probability"]

        return aggregate(
            array_literal(self.roots, "int"), lit(0.0), add_tree_probability
        ) / len(self.roots)


def fit_forest(
    examples: DataFrame, n_trees: int, max_depth: int, path: str | None = None
) -> Forest:
    """Train a forest on a ``features`` array column and a boolean ``label`` column, and save it to ``path``."""
    spark = examples.sparkSession
    path = path or new_work_dir(examples.sparkSession, "forest")
    training_data = examples.select(
        array_to_vector("features").alias("features"), col("label").cast("double")
    )
    with cached(training_data):
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
        )
        classifier.fit(training_data).save(path)
    return Forest.load(spark, path)
