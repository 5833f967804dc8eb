"""Random forests, trained as several concurrent subforests.

MLlib plans each level of a forest on a single thread while the executors are idle. Trees are independent,
so a forest is split into subforests of a few trees whose planning and aggregation overlap, and their votes
are summed. Any prefix of the subforests is itself a smaller forest, which hyperparameter tuning relies on.

Each subforest is moved from the driver heap to shared storage as soon as it is trained. The number in
progress is limited by the available heap, regardless of how many forests are being trained.

Above ``MLLIB_FOREST_ROWS`` rows the driver would still be the bottleneck, so executor tasks train whole trees
(:mod:`aquifer.ml.bagging`), unless the data is too large for a single task.
"""

import json
import math
import random
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, pairwise
from threading import Lock
from typing import Self

import numpy as np
from pyspark import Broadcast
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aquifer.ml.bagging import BinnedRows, fits_in_task_memory, to_node_table
from aquifer.ml.datasets import TARGET, TrainingSet
from aquifer.ml.heap import HeapBudget
from aquifer.ml.matrix import FEATURES
from aquifer.ml.trees import broadcast_packed, broadcast_trees, predict_by_vote
from aquifer.ml.voting import with_feature_values
from aquifer.operators.columns import create_literal_df
from aquifer.operators.sampling import DEFAULT_SEED
from aquifer.session import map_concurrently
from aquifer.settings import MLLIB_FOREST_ROWS
from aquifer.sources.storage import qualify_path, new_scratch_dir, write_table

# The maximum tree depth MLlib supports, used to mean "unlimited".
MAX_TREE_DEPTH = 30

# Planning cost grows with node count, so a subforest holds a few deep trees, or shallow trees up to this leaf budget.
DEEP_TREES_PER_SUBFOREST = 13
LEAVES_PER_SUBFOREST = 2**16

# Approximate driver heap that MLlib uses per leaf while training and while saving a subforest.
TRAINING_BYTES_PER_LEAF = 400
SAVING_BYTES_PER_LEAF = 3000

# Expected fraction of distinct rows in a bootstrap sample, which bounds a tree's leaf count.
BOOTSTRAP_UNIQUE_FRACTION = 0.632

_growing = HeapBudget(0.6)
_saving = HeapBudget(0.3)

# The driver holds several copies of a subforest while broadcasting it, so broadcast packed subforests one at a time.
_transfer_lock = Lock()


@dataclass(frozen=True)
class MLlibSubforest:
    """An MLlib forest saved at ``location``, with its feature importances if already computed."""

    spark: SparkSession
    location: str
    n_trees: int
    known_importances: np.ndarray | None = None

    @classmethod
    def grow(
        cls, learner: RandomForestClassifier, vectors: DataFrame, n_rows: int
    ) -> Self:
        """Train a subforest on ``n_rows`` rows once enough driver heap is free, and save it to shared storage."""
        spark = vectors.sparkSession
        location = new_scratch_dir(spark, "grove")
        max_leaves = learner.getNumTrees() * min(
            2 ** learner.getMaxDepth(), math.ceil(BOOTSTRAP_UNIQUE_FRACTION * n_rows)
        )
        with _growing.reserve(spark, max_leaves * TRAINING_BYTES_PER_LEAF):
            model = learner.fit(vectors)
            with _saving.reserve(
                spark, model.totalNumNodes // 2 * SAVING_BYTES_PER_LEAF
            ):
                model.save(location)
            return cls(
                spark, location, model.getNumTrees, model.featureImportances.toArray()
            )

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self:
        return cls(
            spark, location, spark.read.parquet(f"{location}/treesMetadata").count()
        )

    @cached_property
    def trees(self) -> Broadcast:
        return broadcast_trees(self.spark.read.parquet(f"{self.location}/data"))

    def model(self) -> RandomForestClassificationModel:
        return RandomForestClassificationModel.load(self.location)

    def importances(self) -> np.ndarray:
        return (
            self.model().featureImportances.toArray()
            if self.known_importances is None
            else self.known_importances
        )

    def copy_to(self, location: str) -> None:
        """Copy the saved model to ``location`` using the executors, overwriting any existing model."""
        self.spark.read.text(f"{self.location}/metadata").write.mode("overwrite").text(
            f"{location}/metadata"
        )
        for table in ("treesMetadata", "data"):
            write_table(
                self.spark.read.parquet(f"{self.location}/{table}"),
                f"{location}/{table}",
            )


@dataclass(frozen=True)
class PackedSubforest:
    """Trees trained on the executors and saved at ``location``, one row per tree, packed for prediction."""

    spark: SparkSession
    location: str
    n_trees: int

    @classmethod
    def grow(cls, learner: RandomForestClassifier, rows: BinnedRows) -> Self:
        """Train trees with the learner's tree count, depth and seed, and save them to shared storage."""
        spark = rows.blocks.sparkSession
        n_trees = learner.getNumTrees()
        location = new_scratch_dir(spark, "grove")
        _write_trees(
            rows.grow(n_trees, learner.getMaxDepth(), learner.getSeed()), location
        )
        return cls(spark, location, n_trees)

    @property
    def table(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/data")

    @cached_property
    def trees(self) -> Broadcast:
        table = self.table
        with _transfer_lock:
            return broadcast_packed(table)

    def model(self) -> RandomForestClassificationModel:
        """Convert the trees to an MLlib model by writing them in MLlib's persistence format and loading the result."""
        spark = self.spark
        location = new_scratch_dir(self.spark, "grove")
        sizes = (
            self.table.selectExpr(
                "size(importances) AS numFeatures", "n_classes AS numClasses"
            )
            .first()
            .asDict()
        )
        base_meta = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": "grove",
            "defaultParamMap": {},
        }
        base_meta["paramMap"], tree_count = {"impurity": "gini", "labelCol": TARGET}, {
            "numTrees": self.n_trees
        }
        tree_meta = base_meta | {
            "class": "org.apache.spark.ml.classification.DecisionTreeClassificationModel"
        }
        forest_meta = base_meta | {
            "class": "org.apache.spark.ml.classification.RandomForestClassificationModel"
        }
        metadata = json.dumps(
            forest_meta
            | sizes
            | tree_count
            | {"paramMap": base_meta["paramMap"] | tree_count}
        )
        create_literal_df(spark, [(metadata,)], "value string").coalesce(1).write.text(
            f"{location}/metadata"
        )
        trees_metadata = [
            (tree_id, json.dumps(tree_meta), 1.0) for tree_id in range(self.n_trees)
        ]
        trees_metadata = create_literal_df(
            spark, trees_metadata, "treeID int, metadata string, weights double"
        )
        write_table(trees_metadata, f"{location}/treesMetadata")
        write_table(to_node_table(self.table), f"{location}/data")
        return RandomForestClassificationModel.load(location)

    def importances(self) -> np.ndarray:
        total = np.sum(
            [
                values
                for _, values in sorted(
                    self.table.select("tree", "importances").collect()
                )
            ],
            axis=0,
        )
        return total / (total.sum() or 1)

    def copy_to(self, location: str) -> None:
        """Copy the trees to ``location`` using the executors, overwriting any existing trees."""
        _write_trees(self.table, location)


Subforest = MLlibSubforest | PackedSubforest


@dataclass(frozen=True)
class ForestModel:
    """A trained forest."""

    stored: tuple[Subforest, ...]

    @property
    def groves(self) -> tuple[RandomForestClassificationModel, ...]:
        """The subforests as MLlib models, loaded on the driver for inspection."""
        return tuple(subforest.model() for subforest in self.stored)

    def predict(self, vectors: DataFrame, output: str) -> DataFrame:
        """Add the class code with the most votes as the ``output`` column."""
        return self.predict_stages(vectors, {output: self})

    def predict_stages(
        self, vectors: DataFrame, stages: Mapping[str, Self]
    ) -> DataFrame:
        """Add a prediction column for each stage, a prefix model from :meth:`first`, traversing each tree only once."""
        spark = vectors.sparkSession
        stage_sizes = [len(stage.stored) for stage in stages.values()]
        trees = map_concurrently(spark, lambda subforest: subforest.trees, self.stored)
        vectors = vectors.coalesce(spark.sparkContext.defaultParallelism)
        outputs = {
            output: col("_winners")[index] for index, output in enumerate(stages)
        }
        predictions_df = vectors.withColumn(
            "_winners", predict_by_vote(FEATURES, trees, stage_sizes)
        )
        return predictions_df.withColumns(outputs).drop("_winners")

    def release(self) -> None:
        """Destroy the broadcast trees. Call only once their predictions are computed; later predictions rebroadcast."""
        for subforest in self.stored:
            if broadcast := vars(subforest).pop("trees", None):
                broadcast.destroy()

    def first(self, n_trees: int) -> Self:
        """Return a model of the first ``n_trees`` trees. ``n_trees`` must fall on a subforest boundary."""
        boundaries = list(accumulate(subforest.n_trees for subforest in self.stored))
        return type(self)(self.stored[: boundaries.index(n_trees) + 1])

    def importances(self, names: DataFrame) -> DataFrame:
        """Add the normalized Gini importance and importance rank of each ``feature_position``."""
        decrease = sum(
            subforest.importances() * subforest.n_trees for subforest in self.stored
        )
        nonzero = decrease[decrease > 0]
        rows = [
            (position, value / nonzero.sum(), 1 + int((nonzero > value).sum()))
            for position, value in zip(decrease.nonzero()[0].tolist(), nonzero.tolist())
        ]
        return with_feature_values(
            names, rows, "importance double, importance_rank int", (0.0, 1 + len(rows))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        def save_subforest(index: int) -> None:
            subforest = self.stored[index]
            location = f"{folder}/grove-{index}"
            if qualify_path(spark, subforest.location) != qualify_path(spark, location):
                subforest.copy_to(location)

        map_concurrently(spark, save_subforest, range(len(self.stored)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str, n_groves: int) -> Self:
        locations = [f"{folder}/grove-{index}" for index in range(n_groves)]
        return cls(
            tuple(
                map_concurrently(
                    spark, lambda location: _load_subforest(spark, location), locations
                )
            )
        )


@dataclass(frozen=True)
class Forest:
    """A random forest learner using Gini impurity, bootstrap samples and sqrt(n_features) candidates per split.

    Nodes are split until they are pure or reach ``max_depth``. Model size is bounded by the number of
    training rows, :data:`aquifer.settings.TRAINING_ROWS`.
    """

    n_trees: int = 100
    max_depth: int = MAX_TREE_DEPTH
    seed: int = DEFAULT_SEED

    def fit(self, training: TrainingSet, prefixes: Collection[int] = ()) -> ForestModel:
        """Train the forest. ``prefixes`` are the tree counts that will be passed to :meth:`ForestModel.first`."""
        trees_per_subforest = max(
            LEAVES_PER_SUBFOREST >> self.max_depth, DEEP_TREES_PER_SUBFOREST
        )
        boundaries = sorted(
            {*range(0, self.n_trees, trees_per_subforest), *prefixes, self.n_trees}
        )
        rng = random.Random(self.seed)
        learners = [
            RandomForestClassifier(
                labelCol=TARGET,
                numTrees=end - start,
                maxDepth=self.max_depth,
                impurity="gini",
                featureSubsetStrategy="sqrt",
                bootstrap=True,
                cacheNodeIds=True,
                seed=rng.getrandbits(31),
            )
            for start, end in pairwise(boundaries)
        ]
        spark = training.vectors.sparkSession
        n_rows = training.vectors.count()
        n_features = training.matrix.layout.offsets[None]
        if n_rows > MLLIB_FOREST_ROWS.read(spark) and fits_in_task_memory(
            n_rows, n_features, training.n_classes
        ):
            fit_subforest = partial(PackedSubforest.grow, rows=training.binned)
        else:
            fit_subforest = partial(
                MLlibSubforest.grow, vectors=training.vectors, n_rows=n_rows
            )
        return ForestModel(tuple(map_concurrently(spark, fit_subforest, learners)))


def _write_trees(trees_df: DataFrame, location: str) -> None:
    trees_df.write.parquet(f"{location}/data", mode="overwrite", compression="zstd")


def _load_subforest(spark: SparkSession, location: str) -> Subforest:
    table = spark.read.parquet(f"{location}/data")
    if "nodeData" in table.columns:
        return MLlibSubforest.at(spark, location)
    return PackedSubforest(spark, location, table.count())
