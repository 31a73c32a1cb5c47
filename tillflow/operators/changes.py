"""Sales corrections from a CDC log of inserts (``c``), updates (``u``) and deletes (``d``)."""

from pyspark.sql import DataFrame

from tillflow.operators.history import HistoryTable
from tillflow.operators.upserts import KeyedTable
from tillflow.schemas import COLD_SALE, SALE_FIELDS
from tillflow.sources.batches import Progress
from tillflow.sources.layouts import Layout
from tillflow.sources.table import Table

CORRECTIONS_LAYOUT = Layout(f"{COLD_SALE}, change_seq bigint, is_deleted boolean")


class CorrectedSales:
    """Merge-on-read view of ``history``, including later loads, and the corrections at ``location``.

    Changes may arrive out of order; the highest ``change_seq`` per sale takes precedence. Deletes
    are stored as tombstones so that an older change cannot restore a deleted sale.
    """

    def __init__(self, history: HistoryTable, location: str):
        self.history = history
        table = Table(history.table.spark, location, CORRECTIONS_LAYOUT)
        # The daily mart needs each superseded version until it has processed the next one.
        self.corrections = KeyedTable(
            table, ["transaction_id"], ["change_seq"], fold_every=None
        )

    def add(self, changes_df: DataFrame, progress: Progress | None = None) -> None:
        """Upsert a batch of changes, ignoring records with an unknown ``op``."""
        corrections_df = changes_df.filter("op IN ('c', 'u', 'd')").selectExpr(
            "transaction_id", "after_row.*", "change_seq", "op = 'd' AS is_deleted"
        )
        self.corrections.add(corrections_df, progress)

    def read(self) -> DataFrame:
        """Return the current sales with their latest ``change_seq``, which is null if unchanged."""
        folders = self.corrections.table.listing().folders
        changed_ids_df = self.corrections.table.read(folders).select("transaction_id")
        unchanged_df = self.history.read().join(
            changed_ids_df, "transaction_id", "left_anti"
        )
        changed_df = self.corrections.read(folders).filter("NOT is_deleted")
        sales_df = unchanged_df.select(*SALE_FIELDS).unionByName(
            changed_df, allowMissingColumns=True
        )
        return sales_df.select(*SALE_FIELDS, "change_seq")
