"""Test recovery by injecting a failure at a critical step, resuming the run and returning the result."""

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.errors import StageError
from ledgerstar.plans.etl.journal import Journal
from ledgerstar.plans.etl.run import EtlRun
from ledgerstar.plans.warehouse.store import LakeWarehouse
from ledgerstar.plans.warehouse.targets import (
    PURCHASE_DATES,
    PURCHASE_FACTS,
    PURCHASED_ARTICLES,
    SHIP_MODES,
    SUPPLIERS,
)
from ledgerstar.sources.exports import ExportFolder
from ledgerstar.sources.lake import Lake


class InjectedFailure(Exception):
    """A failure raised deliberately to test recovery."""


class FaultInjectingJournal(Journal):
    """A journal that fails the run after ``step`` executes but before it is recorded as complete."""

    def __init__(self, lake: Lake, step: str):
        super().__init__(lake)
        self._step = step

    def record(self, step: str, notes: dict | None) -> None:
        if step == self._step:
            raise InjectedFailure("stopped on purpose by the recovery drill")
        super().record(step, notes)


def fail_and_resume(source: ExportFolder, lake: Lake, step: str) -> None:
    """Run the pipeline with a failure injected at ``step``, then resume it with the same run id."""
    journal = FaultInjectingJournal(lake, step)
    try:
        EtlRun(lake, journal).run(source)
    except StageError as error:
        if not isinstance(error.failures.get(step), InjectedFailure):
            raise
    else:
        raise ValueError(f"the run has no step {step}")
    EtlRun(lake, Journal(lake, journal.run_id)).run(source)


def etl_resume_after_stop(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fail a full run just after its insert-only purchase facts are written, then resume it.

    This is the only step where a retry could duplicate rows. Returns the stored purchase
    facts with their keys resolved through the stored dimensions.
    """
    lake = Lake(spark, lake_dir)
    fail_and_resume(ExportFolder(spark, source_dir), lake, f"load.{PURCHASE_FACTS}")
    facts = LakeWarehouse(lake).read_facts(
        PURCHASE_FACTS, PURCHASE_DATES, SUPPLIERS, PURCHASED_ARTICLES, SHIP_MODES
    )
    return facts.select(
        "bon_de_commande",
        "date_full",
        "ct_numpayeur",
        "ar_ref",
        "code_expedit",
        "do_ref",
        "qte_fact",
        "total_tva",
        "total_ht",
        "total_ttc",
        "net_a_payer",
    )
