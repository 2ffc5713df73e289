"""Document chains: orders, delivery notes and invoices linked by back orders and consolidated invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from ledgerstar.functions.money import total
from ledgerstar.functions.text import trimmed
from ledgerstar.operators.graphs import with_components
from ledgerstar.sources.erp import ErpSource, compute_line_value
from ledgerstar.sources.scratch import checkpoint_eagerly

# Document number columns that link lines, mapped to the aliases of their distinct counts.
LINK_COLUMNS = {
    "do_piece": "document_count",
    "dl_piecebc": "order_count",
    "dl_piecebl": "delivery_count",
}


def build_document_chains(lines: DataFrame) -> DataFrame:
    """Return one row per connected component of lines linked by ``LINK_COLUMNS`` within a ``do_domaine``."""
    # Lines with the same three document numbers always share a chain, so pre-aggregate them into one node.
    # A line with no document number remains an isolated node.
    unlinked_key = when(coalesce(*LINK_COLUMNS).isNull(), col("dl_no")).alias(
        "unlinked"
    )
    nodes = lines.groupBy("do_domaine", *LINK_COLUMNS, unlinked_key).agg(
        F.min("dl_no").alias("first_line"),
        count("*").alias("lines"),
        F.sum("value").alias("value"),
    )
    components_df = with_components(
        checkpoint_eagerly(nodes),
        "first_line",
        list(LINK_COLUMNS),
        within=["do_domaine"],
    )
    return (
        components_df.groupBy("component", "do_domaine")
        .agg(
            F.min("first_line").alias("chain_id"),
            F.sum("lines").alias("line_count"),
            *(
                count_distinct(column).alias(alias)
                for column, alias in LINK_COLUMNS.items()
            ),
            total("value").alias("total_ht"),
        )
        .select(
            "chain_id", "do_domaine", "line_count", *LINK_COLUMNS.values(), "total_ht"
        )
    )


def document_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group related orders, delivery notes and invoices into document chains."""
    return build_document_chains(
        ErpSource(spark, source_dir).lines(
            value=compute_line_value(),
            **{column: trimmed(column) for column in LINK_COLUMNS},
        )
    )
