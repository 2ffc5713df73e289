"""Tables that track the latest version of each line, even when extracts arrive out of order."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerstar.functions.money import total
from ledgerstar.operators.dedupe import keep_latest
from ledgerstar.operators.merge import newer_than_stored
from ledgerstar.plans.warehouse.targets import BY_LINE_ID
from ledgerstar.sources.lake import Lake, Partitioning, Zone
from ledgerstar.sources.scratch import materialized


class CurrentRows:
    """The latest row per key (line id by default). Stores ``extracted_at`` and ``row_no`` to reject stale updates."""

    def __init__(
        self,
        zone: Zone,
        name: str,
        key: str = "dl_no",
        partitioning: Partitioning | None = BY_LINE_ID,
    ):
        self.table = zone.table(name, partitioning)
        self._key = [key]

    def merge(
        self,
        updates_df: DataFrame,
        before_write: Callable[[DataFrame], object] | None = None,
    ) -> None:
        """Upsert rows that are newer than their stored version. No other rows are written.

        If an existing table is about to change, ``before_write`` is called first with the rows to upsert,
        each with a ``previous`` struct holding the row it replaces.
        """
        latest_df = keep_latest(updates_df.dropna(subset=self._key), self._key)
        if not self.table.exists():
            self.table.replace(latest_df)
            return
        latest_df = materialized(latest_df)
        upserts_df = newer_than_stored(
            latest_df, self.table.read(self.table.partitions_of(latest_df)), self._key
        )
        upserts_df = materialized(
            upserts_df if before_write else upserts_df.drop("previous")
        )
        if not upserts_df.isEmpty():
            if before_write:
                before_write(upserts_df)
            self.table.amend(upserts_df.drop("previous"), self._key)


class CurrentTotals:
    """Incrementally maintained ``line_count`` and ``revenue`` per group, over the latest version of each line.

    Each line's contribution is stored so that a correction can retract it from its previous group.
    An update writes the deltas, then the lines, then the totals, tagged with the lines table's
    revision. If it is interrupted, the next update detects the stale totals and applies the pending deltas.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        group_columns: Sequence[str],
        partitioning: Partitioning,
    ):
        self._groups = group_columns
        self._lines = CurrentRows(lake.state, f"{name}_lines")
        self._differences = lake.state.table(f"{name}_differences")
        self.table = lake.marts.table(name, partitioning)

    def merge(self, lines_df: DataFrame) -> None:
        """Merge lines into the totals. Requires the group columns, ``value`` and the inclusion flag ``counts``."""
        self._catch_up()
        updates_df = lines_df.select(
            "dl_no", "extracted_at", "row_no", *self._groups, "value", "counts"
        )
        self._lines.merge(updates_df, before_write=self._write_differences)
        self._catch_up()

    def _write_differences(self, upserts_df: DataFrame) -> None:
        additions_df = self._contributions(upserts_df, 1)
        retractions_df = self._contributions(upserts_df.select("previous.*"), -1)
        self._differences.replace(
            self._summed(additions_df.unionByName(retractions_df)).filter(
                "line_count != 0 OR revenue != 0"
            )
        )

    def _catch_up(self) -> None:
        revision = self._lines.table.revision
        if revision == (self.table.tag or 0):
            return
        if not self.table.exists():
            self.table.replace(
                self._summed(self._contributions(self._lines.table.read(), 1)),
                tag=revision,
            )
            return
        deltas_df = self._differences.read()
        affected_partitions = self.table.partitions_of(deltas_df)
        totals_df = self._summed(
            self.table.read(affected_partitions).unionByName(deltas_df)
        )
        self.table.replace(
            totals_df.filter("line_count > 0"), affected_partitions, tag=revision
        )

    def _contributions(self, lines_df: DataFrame, sign: int) -> DataFrame:
        revenue = col("value") if sign > 0 else -col("value")
        return lines_df.filter("counts").select(
            *self._groups, lit(sign).alias("line_count"), revenue.alias("revenue")
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._groups).agg(
            F.sum("line_count").alias("line_count"), total("revenue").alias("revenue")
        )
