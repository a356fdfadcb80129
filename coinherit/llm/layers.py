"""Merge-on-read tables that support incremental updates by key without rewriting unchanged rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layered:
    """A table made of the `newest` layer, numbered `older` layers, and tombstones for deleted keys (`withdrawn`)."""

    key: str
    newest: DataFrame
    older: DataFrame | None = None
    withdrawn: DataFrame | None = None
    n_changes: int = 0

    def rows(self) -> DataFrame:
        """Return the current rows, using a single anti join regardless of the number of changes."""
        if not self.n_changes:
            return self.newest
        is_deleted = F.expr(f"{self.key} = _key AND _layer <= _last_layer")
        return (
            self.older.join(self.withdrawn, is_deleted, "left_anti")
            .drop("_layer")
            .unionByName(self.newest)
        )

    def changed(self, deletes_df: DataFrame, inserts_df: DataFrame) -> "Layered":
        """Return a new table with the keys in the materialised `deletes_df` removed, then `inserts_df` appended."""
        layer_id = F.lit(self.n_changes)
        older_df = self.newest.withColumn("_layer", layer_id)
        tombstones_df = deletes_df.select(
            F.col(self.key).alias("_key"), layer_id.alias("_last_layer")
        )
        if self.n_changes:
            older_df = self.older.unionByName(older_df)
            tombstones_df = self.withdrawn.union(tombstones_df)
        return Layered(
            self.key, inserts_df, older_df, tombstones_df, self.n_changes + 1
        )
