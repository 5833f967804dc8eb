"""The two materialized forms of training data: a feature table, and feature vectors partitioned for MLlib."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from aquifer.features.builder import FeatureBlock, FeatureBuilder
from aquifer.features.withdrawal import USAGE, usage_count_columns
from aquifer.ml.bagging import BinnedRows
from aquifer.ml.matrix import FEATURES, FeatureVectorizer
from aquifer.operators.encode import LabelDictionary, sparse_slot_counts
from aquifer.operators.sampling import sample_exact
from aquifer.schema import KEY, LABEL, SITE_USAGES
from aquifer.session import run_concurrently
from aquifer.settings import TRAINING_PARTITION_ROWS, TRAINING_ROWS
from aquifer.sources.artifacts import read_artifact, writing_artifact
from aquifer.sources.storage import checkpoint, new_scratch_dir, write_table

TARGET = "target"
NON_FEATURE_COLUMNS = (KEY, LABEL, TARGET)

# Maximum number of usage labels to save as separate columns, since Spark slows down on wide tables.
MAX_USAGE_COLUMNS = 500


def filter_labelled(observations: DataFrame) -> DataFrame:
    """Return the observations with a non-null label."""
    return observations.filter(isnotnull(LABEL))


@dataclass(frozen=True)
class FeatureTable:
    """Labelled rows (key, features, label and encoded ``target``) with their fitted builder and label dictionary."""

    rows: DataFrame
    builder: FeatureBuilder
    labels: LabelDictionary
    origin: str | None = None

    @classmethod
    def build(
        cls,
        observations: DataFrame,
        blocks: Sequence[FeatureBlock],
        learn_from: DataFrame | None = None,
    ) -> Self:
        """Build the table for all labelled observations. Materialize it with :meth:`save` or :meth:`checkpointed`.

        Imputation values and label codes are fitted on the labelled rows of ``learn_from``, which defaults
        to ``observations``.
        """
        fit_df = filter_labelled(observations if learn_from is None else learn_from)
        builder, labels = run_concurrently(
            observations.sparkSession,
            lambda: FeatureBuilder.fit(fit_df, blocks),
            lambda: LabelDictionary.fit(fit_df, [LABEL]),
        )
        features = filter_labelled(builder.transform(observations, keep=[KEY, LABEL]))
        return cls(
            labels.encode(features, LABEL, TARGET).selectExpr(
                *features.columns, TARGET
            ),
            builder,
            labels,
        )

    def checkpointed(self) -> Self:
        """Materialize the table as Parquet so that each later pass reads only the columns it needs."""
        return replace(
            self,
            rows=write_table(
                self.rows, new_scratch_dir(self.rows.sparkSession, "features")
            ),
        )

    def save(self, folder: str, origin: str) -> Self:
        """Write ``table`` and ``labels``. ``origin`` identifies their inputs and is checked by :meth:`load`.

        Usage counts are also written for external consumers: as one extra column per label or, if there
        are too many labels, as a long-format ``usage_counts`` table with one row per observed key and label pair.
        """
        spark, rows = self.rows.sparkSession, self.rows
        state = {
            "origin": origin,
            "builder": self.builder.to_state(),
            "columns": rows.columns,
        }
        with writing_artifact(spark, folder, state):
            if USAGE in rows.columns:
                slots = rows.select(KEY, f"{USAGE}.*")
                usages = LabelDictionary.fit(slots, SITE_USAGES)
                if len(usages) <= MAX_USAGE_COLUMNS:
                    count_cols = usage_count_columns(
                        sorted(row.label for row in usages.entries.table.collect())
                    )
                    insert_at = rows.columns.index(USAGE) + 1
                    rows = rows.withColumns(count_cols).selectExpr(
                        *rows.columns[:insert_at],
                        *count_cols,
                        *rows.columns[insert_at:],
                    )
                else:
                    counts = sparse_slot_counts(
                        slots, KEY, SITE_USAGES, "usage_label", "n_sites"
                    )
                    write_table(counts, f"{folder}/usage_counts")
            self.labels.save(f"{folder}/labels")
            saved_df = write_table(rows, f"{folder}/table")
        return replace(
            self, rows=saved_df.selectExpr(*self.rows.columns), origin=origin
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, origin: str) -> Self | None:
        """Load the table from ``folder``. Return ``None`` if it is missing, incomplete or has a different origin."""
        state = read_artifact(spark, folder)
        if state is None or state["origin"] != origin:
            return None
        rows = spark.read.parquet(f"{folder}/table").selectExpr(*state["columns"])
        labels = LabelDictionary.load(spark, f"{folder}/labels")
        return cls(rows, FeatureBuilder.from_state(state["builder"]), labels, origin)


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed ``target`` codes and ``features`` vectors, with the vectorizer fitted on all ``n_rows`` rows."""

    vectors: DataFrame
    matrix: FeatureVectorizer
    n_rows: int
    n_classes: int

    @classmethod
    def build(
        cls, rows: DataFrame, n_classes: int, categorical: Collection[str] = ()
    ) -> Self:
        """Fit the vectorizer on all the given feature table rows, then vectorize and partition the training rows.

        Training uses every row, or an exact seeded sample if there are more than ``TRAINING_ROWS``. MLlib samples
        by partition and row position. Both depend only on the keys here, so the model is reproducible on any cluster.
        """
        spark, n_rows = rows.sparkSession, rows.count()
        if not n_rows:
            raise ValueError("there are no labelled rows to train on")
        vectorizer = FeatureVectorizer.fit(rows, NON_FEATURE_COLUMNS, categorical)
        n_train_rows = min(n_rows, TRAINING_ROWS.read(spark))
        vectors = vectorizer.vectors(
            sample_exact(rows, n_train_rows, KEY), keep=[KEY, TARGET]
        )
        n_partitions = math.ceil(n_train_rows / TRAINING_PARTITION_ROWS.read(spark))
        partitioned_df = vectors.repartition(n_partitions, KEY).sortWithinPartitions(
            KEY
        )
        target_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(n_classes, 2)}
        }
        target = col(TARGET).cast("double").alias(TARGET, metadata=target_metadata)
        return cls(
            checkpoint(partitioned_df.select(target, FEATURES)),
            vectorizer,
            n_rows,
            n_classes,
        )

    @cached_property
    def binned(self) -> BinnedRows:
        """The vectors binned to one byte per value, cached for reuse by every forest trained on them."""
        return BinnedRows.of(self.vectors, FEATURES, TARGET, self.n_classes)
