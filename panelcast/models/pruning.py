"""Prune a fitted random forest to a smaller depth."""

from collections import defaultdict

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from panelcast.sources.readers import create_local_dataframe
from panelcast.sources.workspace import scratch_folder
from panelcast.sources.writers import write_parquet

# Sentinel values that identify a leaf in a saved forest's node table.
_LEAF_FIELDS = {"leftChild": -1, "rightChild": -1, "gain": -1.0}


def cut_forest(
    spark: SparkSession, forest: RandomForestRegressionModel, depth: int
) -> RandomForestRegressionModel:
    """Return a copy of the forest with the nodes at ``depth`` as leaves. Every node already stores its mean label.

    PySpark exposes a forest's nodes only in its saved form, so the model is saved, pruned and reloaded. The size of the
    collected node table is bounded by the number and depth of the trees, regardless of the training data size.
    """
    with scratch_folder(spark, "cut-forest") as temp_dir:
        forest.save(temp_dir)
        nodes_df = spark.read.parquet(f"{temp_dir}/data")
        trees = defaultdict(dict)
        for row in nodes_df.collect():
            trees[row.treeID][row.nodeData.id] = row.nodeData
        pruned_rows = [
            {"treeID": tree_id, "nodeData": node}
            for tree_id, nodes in trees.items()
            for node in _prune_nodes(nodes, depth)
        ]
        write_parquet(
            create_local_dataframe(spark, pruned_rows, nodes_df.schema),
            f"{temp_dir}/data",
        )
        pruned_forest = RandomForestRegressionModel.load(temp_dir)
    return pruned_forest.copy({pruned_forest.maxDepth: depth})


def _prune_nodes(
    nodes: dict, depth: int, root_id: int = 0, first_id: int = 0
) -> list[dict]:
    """Return the nodes down to ``depth`` below ``root_id``, renumbered in preorder as saved IDs must be contiguous."""
    node = nodes[root_id].asDict(recursive=True) | {"id": first_id}
    if depth == 0 or node["leftChild"] == _LEAF_FIELDS["leftChild"]:
        return [node | _LEAF_FIELDS]
    left = _prune_nodes(nodes, depth - 1, node["leftChild"], first_id + 1)
    right = _prune_nodes(nodes, depth - 1, node["rightChild"], first_id + 1 + len(left))
    return [
        node | {"leftChild": left[0]["id"], "rightChild": right[0]["id"]},
        *left,
        *right,
    ]
