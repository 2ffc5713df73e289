"""Row-level audit trail of the data that staging drops or backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerstar.errors import StageError
from ledgerstar.functions.documents import delivery_note_in
from ledgerstar.functions.text import squeezed
from ledgerstar.layouts import LINES
from ledgerstar.operators.columns import union_all
from ledgerstar.parallel import map_collecting_errors
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.lake import Lake


def quarantine_dropped_rows(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine each row that staging drops, with all columns and the drop reason, and return an index of the rows."""
    erp = ErpSource(spark, source_dir)
    lake = Lake(spark, lake_dir)

    def write_quarantine(table_name: str) -> DataFrame:
        quarantined = lake.quarantine.write(
            table_name, erp.cleaner(table_name).dropped(erp.raw(table_name))
        )
        return quarantined.select(
            lit(table_name).alias("table_name"), "row_no", "reason"
        )

    indexes, errors = map_collecting_errors(spark, write_quarantine, erp.folder.names())
    if errors:
        raise StageError(errors)
    return union_all(indexes.values())


def backfill_delivery_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cleaned description and the number extracted from it for each valid line without a delivery note."""
    erp = ErpSource(spark, source_dir)
    cleaner = erp.cleaner(LINES)
    lines = cleaner.with_nulls(erp.raw(LINES).filter(cleaner.is_kept()))
    return lines.filter("dl_piecebl IS NULL").select(
        "row_no",
        "dl_no",
        squeezed("dl_design").alias("clean_design"),
        delivery_note_in("dl_design").alias("dl_piecebl"),
    )
