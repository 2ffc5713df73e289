"""Revenue reports: by family and month, by customer, by article and year over year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    lit,
    month,
    row_number,
    when,
    year,
)

from ledgerstar.functions.conversions import as_amount, as_time
from ledgerstar.functions.money import safe_divide, total
from ledgerstar.operators.joins import lookup
from ledgerstar.operators.ordering import with_running_sums
from ledgerstar.sources.erp import ErpSource, compute_line_value
from ledgerstar.sources.scratch import checkpoint_eagerly

# A customer qualifies for a class if higher-ranked customers account for less than this percentage of total revenue.
CLASS_A_LIMIT = 80
CLASS_B_LIMIT = 95


def compute_family_rollup(lines: DataFrame) -> DataFrame:
    """Roll up line count, customer count and revenue by year, family and month, with subtotals and a grand total."""
    dated_lines = lines.withColumns(
        {"annee": year("do_date"), "mois": month("do_date")}
    )
    levels = ["annee", "code_famille", "mois"]
    # Pre-aggregate by customer, because the rollup replicates its input once per level.
    by_customer = dated_lines.groupBy(*levels, "ct_num").agg(
        count("*").alias("lines"), F.sum("value").alias("value")
    )
    rollup = by_customer.rollup(*levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("detail_level"),
        F.sum("lines").alias("line_count"),
        count_distinct("ct_num").alias("customer_count"),
        total("value").alias("revenue"),
    )
    return rollup.select(
        "detail_level", *levels, "line_count", "customer_count", "revenue"
    )


def sales_rollup_by_family(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report revenue and customers by year, article family and month, with subtotals and a grand total."""
    erp = ErpSource(spark, source_dir)
    lines = erp.sales_lines(
        "ct_num", "ar_ref", do_date=as_time("do_date"), value=compute_line_value()
    )
    return compute_family_rollup(erp.with_family(lines))


def assign_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank customers with positive revenue and add their cumulative revenue share and ABC class."""
    revenues = (
        lines.filter("ct_num IS NOT NULL")
        .groupBy("ct_num")
        .agg(total("value").alias("revenue"))
    )
    ranked = with_running_sums(
        revenues.filter("revenue > 0"),
        [],
        [desc("revenue"), "ct_num"],
        rank_no=lit(1),
        reached=col("revenue"),
    )
    with_grand_total = ranked.withColumn(
        "overall", ranked.select(F.sum("revenue")).scalar()
    )
    abc_class_expr = f"""CASE
        WHEN (reached - revenue) * 100 < overall * {CLASS_A_LIMIT} THEN 'A'
        WHEN (reached - revenue) * 100 < overall * {CLASS_B_LIMIT} THEN 'B'
        ELSE 'C'
    END AS abc_class"""
    return with_grand_total.select(
        "ct_num",
        "revenue",
        "rank_no",
        safe_divide(col("reached"), col("overall")).alias("cumulative_share"),
        expr(abc_class_expr),
    )


def customer_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank customers by revenue and classify them as A, B or C by cumulative revenue share."""
    erp = ErpSource(spark, source_dir)
    classes = assign_abc_classes(erp.sales_lines("ct_num", value=compute_line_value()))
    with_names = classes.join(
        erp.accounts(raison_sociale=col("ct_intitule")), "ct_num", "left"
    )
    return with_names.select(
        "ct_num",
        "raison_sociale",
        "revenue",
        "rank_no",
        "cumulative_share",
        "abc_class",
    )


def get_top_articles(lines: DataFrame, top: int) -> DataFrame:
    """Return each customer's ``top`` articles by revenue."""
    totals = (
        lines.dropna(subset=["ct_num", "ar_ref"])
        .groupBy("ct_num", "ar_ref")
        .agg(
            count("*").alias("line_count"),
            total("quantity").alias("quantity"),
            total("value").alias("revenue"),
        )
    )
    # Spark also applies the row_number filter before the shuffle, so each task shuffles only its
    # local top N articles per customer, however many articles that customer has.
    rank = row_number().over(
        Window.partitionBy("ct_num").orderBy(desc("revenue"), "ar_ref")
    )
    return totals.withColumn("rank_no", rank).filter(col("rank_no") <= top)


def top_articles_per_customer(
    spark: SparkSession, source_dir: str, top: int = 5
) -> DataFrame:
    """List each customer's best-selling articles, five by default."""
    erp = ErpSource(spark, source_dir)
    lines = erp.sales_lines(
        "ct_num", "ar_ref", quantity=as_amount("dl_qte"), value=compute_line_value()
    )
    top_articles = lookup(
        get_top_articles(lines, top), erp.articles("ar_design"), ["ar_ref"]
    )
    return top_articles.select(
        "ct_num", "rank_no", "ar_ref", "ar_design", "line_count", "quantity", "revenue"
    )


def compare_year_over_year(lines: DataFrame) -> DataFrame:
    """Compare each customer's yearly revenue with the prior year's, wherever either year has sales lines."""
    valid_lines = lines.dropna(subset=["ct_num", "annee"])
    by_year = checkpoint_eagerly(
        valid_lines.groupBy("ct_num", "annee").agg(total("value").alias("amount"))
    )
    # Emit each total twice: as revenue for its own year and as prior-year revenue for the next.
    stacked = by_year.selectExpr(
        "ct_num", "amount", "stack(2, annee, true, annee + 1, false) AS (annee, is_own)"
    )
    comparison = (
        stacked.filter(col("annee") <= by_year.select(F.max("annee")).scalar())
        .groupBy("ct_num", "annee")
        .agg(
            total(expr("IF(is_own, amount, NULL)")).alias("revenue"),
            total(expr("IF(is_own, NULL, amount)")).alias("previous_revenue"),
            expr(
                "CASE WHEN every(is_own) THEN 'gained' WHEN any(is_own) THEN 'kept' ELSE 'lost' END AS status"
            ),
        )
    )
    previous_revenue = col("previous_revenue")
    growth = when(
        previous_revenue > 0,
        safe_divide(col("revenue") - previous_revenue, previous_revenue),
    )
    return comparison.select(
        "ct_num",
        "annee",
        "revenue",
        "previous_revenue",
        growth.alias("growth"),
        "status",
    )


def customer_sales_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report year-over-year revenue per customer, with a status of ``gained``, ``kept`` or ``lost``."""
    lines = ErpSource(spark, source_dir).sales_lines(
        "ct_num", annee=year(as_time("do_date")), value=compute_line_value()
    )
    return compare_year_over_year(lines)
