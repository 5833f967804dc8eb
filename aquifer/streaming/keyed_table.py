"""A merge-on-read Parquet table that supports upserts and deletes from micro-batches.

Parquet cannot be updated in place, and rewriting a large table would dominate the cost of every
batch. Each batch therefore writes only its changed rows, to a part directory named after its batch
ID, and newer parts take precedence on read. When there are too many parts, a batch compacts the
newest ones into its own but skips much larger ones, so its cost does not grow with the table's
history. A retried batch rebuilds its own part from the earlier ones, so a restart neither loses nor
duplicates data.

Rows are sorted by a hash bucket of their key, so a lookup of a few keys can skip nearly all Parquet
pages.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from aquifer.operators.joins import LookupTable, join_null_safe
from aquifer.operators.versions import get_latest_per_key
from aquifer.settings import MAX_TABLE_PARTS
from aquifer.sources.artifacts import read_artifact, writing_artifact
from aquifer.sources.storage import get_content_summary, list_names

# A key's latest change is the maximum by these columns. Within a batch, an upsert overrides a delete.
CHANGE_ORDER_COLUMNS = ("_batch", "_present")

BUCKET = "_bucket"
N_BUCKETS = 2**14

# A lookup reads one page and the dictionary of each column, so both are kept small.
PARQUET_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "2000",
    "parquet.dictionary.page.size": "16384",
}


class _TablePart(NamedTuple):
    """The output of a committed batch, covering all changes from batch ``since`` through that batch."""

    location: str
    schema: StructType
    since: int


@dataclass(frozen=True)
class KeyedTable:
    """A table stored at ``location``, with at most one row for each combination of ``keys``.

    Rows are bucketed and looked up by the first ``n_leading`` keys, or by all keys by default.
    """

    spark: SparkSession
    location: str
    keys: tuple[str, ...]
    n_leading: int | None = None

    def merge(
        self, batch_id: int, rows: DataFrame, remove: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``remove``, then upsert ``rows``, replacing matching rows in full."""
        changes_df = rows.withColumn("_present", lit(True))
        if remove is not None:
            tombstones_df = remove.selectExpr(*self.keys, "false AS _present")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumns(
            {"_batch": lit(batch_id).cast("long"), BUCKET: self._bucket()}
        )
        if parts_to_compact := self._absorbable(self._parts(batch_id - 1)):
            changes_df = get_latest_per_key(
                changes_df.unionByName(self._open(parts_to_compact)),
                (*self.keys, BUCKET),
                CHANGE_ORDER_COLUMNS,
            )
        first_batch_id = parts_to_compact[-1].since if parts_to_compact else batch_id
        # Tombstones are only needed while an older part may still contain the key.
        changes_df = (
            changes_df.filter("_present") if first_batch_id == 0 else changes_df
        )
        part_dir = f"{self.location}/{batch_id:012d}"
        with writing_artifact(
            self.spark,
            part_dir,
            {"since": first_batch_id, "schema": changes_df.schema.jsonValue()},
        ):
            clustered_df = changes_df.hint("rebalance", BUCKET).sortWithinPartitions(
                BUCKET
            )
            clustered_df.write.options(**PARQUET_WRITE_OPTIONS).parquet(
                f"{part_dir}/rows", "overwrite"
            )

    def read(
        self, through: int | None = None, among: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the table as of batch ``through`` (default: latest), or return ``None`` before the first merge.

        If ``among`` is given, return only the rows that match its leading keys, scanning only their buckets.
        """
        parts = self._parts(through)
        if not parts:
            return None
        base_and_deltas = [
            self._open(part_group)
            for part_group in (parts[-1:], parts[:-1])
            if part_group
        ]
        if among is not None:
            leading_keys = self.keys[: self.n_leading]
            key_lookup = LookupTable.build(among.select(*leading_keys).distinct())
            bucket_ids_sql = key_lookup.table.agg(
                array_join(collect_set(self._bucket().cast("string")), ",")
            ).first()[0]
            pruned_dfs = (
                df.filter(f"{BUCKET} IN ({bucket_ids_sql or -1})")
                for df in base_and_deltas
            )
            base_and_deltas = [
                join_null_safe(df, key_lookup.join_side, leading_keys, "left_semi")
                for df in pruned_dfs
            ]
        snapshot_df = base_and_deltas[0].filter("_present")
        for delta_df in base_and_deltas[1:]:
            changed_keys_df = LookupTable.build(
                delta_df.select(*self.keys).distinct()
            ).join_side
            upserts_df = get_latest_per_key(
                delta_df, self.keys, CHANGE_ORDER_COLUMNS
            ).filter("_present")
            snapshot_df = join_null_safe(
                snapshot_df, changed_keys_df, self.keys, "left_anti"
            ).unionByName(upserts_df)
        return snapshot_df.select(
            *dict.fromkeys([*self.keys, *snapshot_df.columns])
        ).drop(BUCKET, *CHANGE_ORDER_COLUMNS)

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.keys[: self.n_leading]), lit(N_BUCKETS)).cast("int")

    def _absorbable(self, parts: list[_TablePart]) -> list[_TablePart]:
        """Select the parts to compact once the part count reaches its limit.

        Parts are taken newest first, stopping before one that is over twice the total size selected so far.
        """
        selected, total_bytes = [], 0
        for part in parts if len(parts) >= MAX_TABLE_PARTS.read(self.spark) else ():
            part_bytes = get_content_summary(self.spark, part.location)["bytes"]
            if selected and part_bytes > 2 * total_bytes:
                break
            selected = [*selected, part]
            total_bytes = total_bytes + part_bytes
        return selected

    def _parts(self, through: int | None) -> list[_TablePart]:
        """List the committed parts that make up the table as of batch ``through``, newest first."""
        parts = []
        for name in reversed(list_names(self.spark, self.location)):
            in_range = name.isdigit() and (through is None or int(name) <= through)
            if in_range and (
                metadata := read_artifact(self.spark, f"{self.location}/{name}")
            ):
                schema = StructType.fromJson(metadata["schema"])
                parts.append(
                    _TablePart(
                        f"{self.location}/{name}/rows", schema, metadata["since"]
                    )
                )
                through = metadata["since"] - 1
        return parts

    def _open(self, parts: list[_TablePart]) -> DataFrame:
        return self.spark.read.schema(parts[0].schema).parquet(
            *(part.location for part in parts)
        )
