"""Pricing reports: margins at last cost, catalogue price variances and unit price outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, max_by

from ledgerstar.functions.conversions import as_amount, as_time
from ledgerstar.functions.money import multiply_add
from ledgerstar.layouts import CATALOGUE, PURCHASE_DOMAIN, SALES_DOMAIN
from ledgerstar.operators.dedupe import keep_first
from ledgerstar.operators.joins import as_of_join, lookup
from ledgerstar.operators.quantiles import exact_percentiles
from ledgerstar.sources.erp import ErpSource, compute_line_value
from ledgerstar.sources.scratch import checkpoint_eagerly

# A price is an outlier if it differs from the article's median by more than this factor.
# Articles with too few lines are not checked.
OUTLIER_FACTOR = 3
OUTLIER_MIN_LINES = 5


def compute_margins(lines: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute each sales line's margin at the last purchase price as of the sale, falling back to ``standard_cost``."""
    purchases = lines.filter(
        f"do_domaine = {PURCHASE_DOMAIN} AND price > 0 AND do_date IS NOT NULL"
    )
    costs = purchases.groupBy("ar_ref", col("do_date").alias("paid_at")).agg(
        max_by("price", "dl_no").alias("last_cost")
    )
    sales = lines.filter(f"do_domaine = {SALES_DOMAIN}").select(
        "dl_no", "ar_ref", "do_date", "quantity", "revenue"
    )
    sales_with_cost = as_of_join(
        sales, costs, by="ar_ref", time="do_date", since="paid_at", row_id="dl_no"
    )
    unit_cost = coalesce("last_cost", "standard_cost")
    cost_source_expr = """CASE
        WHEN last_cost IS NOT NULL THEN 'purchase'
        WHEN standard_cost IS NOT NULL THEN 'article'
        ELSE 'none'
    END"""
    return lookup(sales_with_cost, articles, ["ar_ref"]).select(
        "dl_no",
        "ar_ref",
        "revenue",
        unit_cost.alias("unit_cost"),
        expr(cost_source_expr).alias("cost_source"),
        multiply_add(-col("quantity"), unit_cost, col("revenue")).alias("margin"),
    )


def sales_margin_at_last_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each sales line's margin at the last purchase price of its article."""
    erp = ErpSource(spark, source_dir)
    lines = erp.lines(
        "ar_ref",
        do_date=as_time("do_date"),
        price=as_amount("dl_prixunitaire"),
        quantity=as_amount("dl_qte"),
        revenue=compute_line_value(),
    )
    return compute_margins(lines, erp.articles(standard_cost=as_amount("ar_prixach")))


def compute_price_variances(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compare each purchase line's ``paid_price`` with the price of its first matching staged catalogue entry."""
    join_keys = ["af_reffourniss", "ct_num"]
    prices = catalogue.select(
        "row_no",
        *join_keys,
        as_amount("af_prixach").alias("old_price"),
        as_amount("af_prixachnouv").alias("new_price"),
        as_time("af_dateapplication").alias("new_from"),
    )
    priced_lines = lookup(lines, keep_first(prices, join_keys), join_keys).withColumn(
        "list_price",
        expr("coalesce(IF(do_date >= new_from, new_price, NULL), old_price)"),
    )
    overpaid = multiply_add(col("quantity"), col("paid_price") - col("list_price"))
    return priced_lines.select(
        "dl_no",
        "ct_num",
        "af_reffourniss",
        "paid_price",
        "list_price",
        overpaid.alias("overpaid"),
    )


def purchase_price_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the price paid on each purchase line with the supplier's catalogue price on the purchase date."""
    erp = ErpSource(spark, source_dir)
    lines = erp.purchase_lines(
        "ct_num",
        "af_reffourniss",
        do_date=as_time("do_date"),
        paid_price=as_amount("dl_prixunitaire"),
        quantity=as_amount("dl_qte"),
    )
    return compute_price_variances(lines, erp.staged(CATALOGUE, keyed_by="ct_num"))


def find_price_outliers(lines: DataFrame) -> DataFrame:
    """Return the lines whose positive ``unit_price`` is an outlier relative to the article's exact median."""
    priced_lines = checkpoint_eagerly(
        lines.filter("ar_ref IS NOT NULL AND unit_price > 0")
    )
    medians = exact_percentiles(
        priced_lines, ["ar_ref"], "unit_price", {"median_price": 50}
    )
    direction_expr = f"""CASE
        WHEN unit_price > median_price * {OUTLIER_FACTOR} THEN 'high'
        WHEN unit_price * {OUTLIER_FACTOR} < median_price THEN 'low'
    END AS direction"""
    with_median = lookup(
        priced_lines,
        medians.filter(col("row_count") >= OUTLIER_MIN_LINES),
        ["ar_ref"],
        "inner",
    )
    flagged = with_median.selectExpr(
        *priced_lines.columns,
        "median_price",
        "row_count AS article_lines",
        direction_expr,
    )
    return flagged.filter("direction IS NOT NULL")


def unit_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag sales lines whose unit price is far from the article's median as likely data entry errors."""
    lines = ErpSource(spark, source_dir).sales_lines(
        "ar_ref", "ct_num", unit_price=as_amount("dl_prixunitaire")
    )
    return find_price_outliers(lines)
