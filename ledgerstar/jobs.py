"""Registry of the jobs that run on a source directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerstar.plans.discovery.dependencies import discover_column_dependencies
from ledgerstar.plans.discovery.file_joins import discover_file_joins
from ledgerstar.plans.discovery.overlap import (
    discover_foreign_keys,
    discover_join_keys,
    top_join_results,
)
from ledgerstar.plans.discovery.trial_joins import (
    join_result_duplicates,
    lines_of_purchase_documents,
    pair_headers_with_lines,
)
from ledgerstar.plans.entities.accounts import (
    duplicate_account_groups,
    similar_account_names,
    ultimate_payer,
)
from ledgerstar.plans.entities.documents import document_chains
from ledgerstar.plans.etl.deliveries import etl_incremental_run
from ledgerstar.plans.etl.drill import etl_resume_after_stop
from ledgerstar.plans.etl.run import etl_full_run, transform_run
from ledgerstar.plans.extraction.export import extract_source_tables
from ledgerstar.plans.extraction.publish import publish_csv_tables
from ledgerstar.plans.incremental.accounts import (
    late_arriving_accounts,
    upsert_accounts_some_columns,
    upsert_customer_dimension,
)
from ledgerstar.plans.incremental.changes import detect_line_changes
from ledgerstar.plans.incremental.facts import append_purchases_fact, upsert_sales_fact
from ledgerstar.plans.incremental.history import (
    account_history,
    lines_with_account_as_of,
)
from ledgerstar.plans.incremental.monthly_sales import refresh_monthly_sales
from ledgerstar.plans.models.article_family import predict_article_family
from ledgerstar.plans.models.forecast import forecast_family_sales
from ledgerstar.plans.models.lead_time import predict_lead_time
from ledgerstar.plans.models.segments import segment_customers
from ledgerstar.plans.profiling.catalogue import search_columns, shared_column_names
from ledgerstar.plans.profiling.columns import (
    profile_column_duplicates,
    profile_completeness,
)
from ledgerstar.plans.profiling.folder import stage_and_profile_folder
from ledgerstar.plans.profiling.sizes import (
    profile_empty_table_share,
    profile_table_sizes,
)
from ledgerstar.plans.profiling.sketches import (
    approx_amount_quantiles,
    approx_distinct_counts,
    approx_hot_keys,
    approx_join_key_overlap,
)
from ledgerstar.plans.quality.audits import (
    audit_date_conversions,
    audit_number_conversions,
)
from ledgerstar.plans.quality.constraints import (
    check_foreign_keys,
    check_primary_keys,
    check_required_values,
    check_types_and_lengths,
)
from ledgerstar.plans.quality.declared import check_declared_model
from ledgerstar.plans.quality.dimensions import (
    dimension_conflicts,
    unknown_member_report,
)
from ledgerstar.plans.quality.payments import reconcile_payments_with_headers
from ledgerstar.plans.quality.reconciliation import (
    duplicate_supplier_invoices,
    reconcile_headers_with_lines,
    reconcile_zone_totals,
)
from ledgerstar.plans.raw_files.inventory import (
    extract_file_headers,
    infer_column_types,
)
from ledgerstar.plans.raw_files.records import read_csv_declared_schema, stage_raw_files
from ledgerstar.plans.reports.prices import (
    purchase_price_variance,
    sales_margin_at_last_cost,
    unit_price_outliers,
)
from ledgerstar.plans.reports.revenue import (
    customer_abc_classes,
    customer_sales_year_over_year,
    sales_rollup_by_family,
    top_articles_per_customer,
)
from ledgerstar.plans.reports.stock import stock_cover_by_article
from ledgerstar.plans.reports.supply import (
    deliveries_on_time_in_full,
    delivery_lead_times,
    supplier_spend_by_quarter,
)
from ledgerstar.plans.staging.tables import (
    stage_all_tables,
    stage_headers,
    stage_lines,
    stage_supplier_articles,
)
from ledgerstar.plans.staging.trail import (
    backfill_delivery_notes,
    quarantine_dropped_rows,
)
from ledgerstar.plans.stars.purchases import (
    purchases_dim_article,
    purchases_dim_date,
    purchases_dim_family,
    purchases_dim_ship_mode,
    purchases_dim_supplier,
    purchases_star,
)
from ledgerstar.plans.stars.sales import (
    sales_dim_article,
    sales_dim_customer,
    sales_dim_date,
    sales_dim_family,
    sales_star,
)
from ledgerstar.plans.warehouse.load import load_warehouse
from ledgerstar.plans.warehouse.relational import load_relational_model
from ledgerstar.plans.warehouse.upkeep import warehouse_upkeep
from ledgerstar.plans.wide.purchases import wide_purchases
from ledgerstar.plans.wide.sales import fill_missing_families, wide_sales
from ledgerstar.streaming.files import stream_ingest_files
from ledgerstar.streaming.lines import (
    stream_daily_sales,
    stream_stage_lines,
    stream_upsert_lines,
)
from ledgerstar.streaming.matching import stream_match_lines_to_headers
from ledgerstar.streaming.quality import stream_extract_quality

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        discover_join_keys,
        pair_headers_with_lines,
        top_join_results,
        join_result_duplicates,
        discover_foreign_keys,
        discover_column_dependencies,
        discover_file_joins,
        lines_of_purchase_documents,
        ultimate_payer,
        duplicate_account_groups,
        document_chains,
        similar_account_names,
        etl_full_run,
        etl_resume_after_stop,
        etl_incremental_run,
        transform_run,
        extract_source_tables,
        publish_csv_tables,
        upsert_sales_fact,
        append_purchases_fact,
        upsert_accounts_some_columns,
        upsert_customer_dimension,
        detect_line_changes,
        account_history,
        lines_with_account_as_of,
        late_arriving_accounts,
        refresh_monthly_sales,
        predict_article_family,
        predict_lead_time,
        segment_customers,
        forecast_family_sales,
        profile_table_sizes,
        profile_empty_table_share,
        profile_completeness,
        profile_column_duplicates,
        stage_and_profile_folder,
        approx_distinct_counts,
        approx_join_key_overlap,
        approx_amount_quantiles,
        approx_hot_keys,
        search_columns,
        shared_column_names,
        audit_number_conversions,
        audit_date_conversions,
        check_primary_keys,
        check_foreign_keys,
        check_required_values,
        check_types_and_lengths,
        check_declared_model,
        dimension_conflicts,
        unknown_member_report,
        reconcile_zone_totals,
        reconcile_headers_with_lines,
        duplicate_supplier_invoices,
        reconcile_payments_with_headers,
        extract_file_headers,
        stage_raw_files,
        read_csv_declared_schema,
        infer_column_types,
        sales_rollup_by_family,
        customer_abc_classes,
        top_articles_per_customer,
        customer_sales_year_over_year,
        supplier_spend_by_quarter,
        sales_margin_at_last_cost,
        purchase_price_variance,
        delivery_lead_times,
        deliveries_on_time_in_full,
        unit_price_outliers,
        stock_cover_by_article,
        stage_all_tables,
        stage_lines,
        stage_headers,
        stage_supplier_articles,
        backfill_delivery_notes,
        quarantine_dropped_rows,
        sales_star,
        sales_dim_family,
        sales_dim_article,
        sales_dim_customer,
        sales_dim_date,
        purchases_star,
        purchases_dim_family,
        purchases_dim_article,
        purchases_dim_supplier,
        purchases_dim_date,
        purchases_dim_ship_mode,
        load_warehouse,
        warehouse_upkeep,
        load_relational_model,
        wide_sales,
        wide_purchases,
        fill_missing_families,
        stream_ingest_files,
        stream_stage_lines,
        stream_upsert_lines,
        stream_daily_sales,
        stream_match_lines_to_headers,
        stream_extract_quality,
    )
}
