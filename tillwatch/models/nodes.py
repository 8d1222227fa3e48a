"""Read and update fitted tree nodes, which MLlib exposes to Python only through its saved model files."""

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col

from tillwatch.sources.scratch import temporary_folder

# MLlib's GBT margin (the weighted sum of tree predictions) is half the log-odds.
LOG_ODDS_PER_MARGIN = 2


def tree_nodes(spark: SparkSession, trees: GBTClassificationModel) -> pa.Table:
    """Return all nodes, sorted by tree and in preorder within each tree."""
    with temporary_folder(spark) as temp_dir:
        trees.save(f"{temp_dir}/trees")
        nodes = spark.read.parquet(f"{temp_dir}/trees/data").select(
            "treeID", "nodeData.*"
        )
        projected = nodes.select(
            "treeID",
            "id",
            "prediction",
            "leftChild",
            "rightChild",
            "split.featureIndex",
        )
        return projected.toArrow().sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        )


def with_node_predictions(
    spark: SparkSession, trees: GBTClassificationModel, updates: pa.Table
) -> GBTClassificationModel:
    """Return a copy of the model where each node in ``updates``, keyed by ``treeID`` and ``id``, predicts ``value``."""
    with temporary_folder(spark) as temp_dir:
        trees.save(f"{temp_dir}/old")
        spark.read.text(f"{temp_dir}/old/metadata").write.text(
            f"{temp_dir}/new/metadata"
        )
        spark.read.parquet(f"{temp_dir}/old/treesMetadata").write.parquet(
            f"{temp_dir}/new/treesMetadata"
        )
        nodes = spark.read.parquet(f"{temp_dir}/old/data").withColumn(
            "id", col("nodeData.id")
        )
        nodes = nodes.join(spark.createDataFrame(updates), ["treeID", "id"], "left")
        updated_node = col("nodeData").withField(
            "prediction", coalesce("value", "nodeData.prediction")
        )
        nodes.select("treeID", updated_node.alias("nodeData")).write.parquet(
            f"{temp_dir}/new/data"
        )
        return GBTClassificationModel.load(f"{temp_dir}/new")
