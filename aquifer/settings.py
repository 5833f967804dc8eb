"""Tuning settings, read from the Spark session so that they can be set per cluster with ``--conf``."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default."""

    key: str
    default: int

    def read(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a lookup table to broadcast.
BROADCAST_BYTES = Setting("spark.aquifer.broadcastBytes", 64 * 1024 * 1024)

# Maximum number of hot keys that bypass the shuffle when a lookup table is too large to broadcast.
MAX_HOT_KEYS = Setting("spark.aquifer.hotKeys", 10_000)

# Target maximum number of rows per segment of an ordered group.
SEGMENT_ROWS = Setting("spark.aquifer.segmentRows", 1_000_000)

# Maximum number of independent Spark actions (reports, ensemble members) submitted concurrently.
MAX_CONCURRENT_ACTIONS = Setting("spark.aquifer.concurrentActions", 8)

# Maximum number of labelled rows used to fit trees. Larger inputs get an exact-size seeded sample after any split.
# A fully grown tree takes about 67 bytes per row, and each prediction task holds all trees: 500 MB for 150 trees.
TRAINING_ROWS = Setting("spark.aquifer.trainingRows", 50_000)

# Number of training rows per partition. MLlib shuffles one histogram per tree node and partition.
TRAINING_PARTITION_ROWS = Setting("spark.aquifer.trainingPartitionRows", 25_000)

# Forests with up to this many training rows always use MLlib: 100 fully grown trees fit in the default driver heap.
MLLIB_FOREST_ROWS = Setting("spark.aquifer.mllibForestRows", 2**14)

# Number of parts a streaming table accumulates before a micro-batch compacts the newest ones into its own part.
MAX_TABLE_PARTS = Setting("spark.aquifer.maxTableParts", 16)
