"""Current-state tables kept by upserts: one current version per posting, one
current size per company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.functions.casts import epoch_ms_to_timestamp
from jobmarket.plans.companies import latest_snapshots
from jobmarket.plans.layers import Layers
from jobmarket.plans.quality import best_raw_versions, version_order
from jobmarket.plans.silver import kept_postings, typed_posting_columns
from jobmarket.session import new_work_dir
from jobmarket.sources.changelog import KeyedChangeLog


def merge_posting_batch(log: KeyedChangeLog, raw_batch: DataFrame, batch_id: int, strict: bool = True) -> None:
    """Upsert one batch of raw postings: clean it, keep each job id's greatest version
    of the batch, and record it as the batch's changes.  Replaying a batch id
    replaces its changes, so a replay changes nothing."""
    log.write(best_raw_versions(kept_postings(raw_batch, strict), strict), batch_id)


def current_postings_table(log: KeyedChangeLog, strict: bool = True) -> DataFrame:
    """The current postings: per job id, the greatest version over all merged batches,
    whatever order the batches came in, typed like silver plus ``listed_time``."""
    raw = log.current(order=version_order(strict))
    return raw.select(*typed_posting_columns(strict), epoch_ms_to_timestamp("listed_time", strict).alias("listed_time"))


def company_size_log(spark: SparkSession, path: str) -> KeyedChangeLog:
    """The current company size table under ``path``, keyed by ``company_id``."""
    return KeyedChangeLog(spark, path, ["company_id"], totals=("snapshots",))


def upsert_latest_snapshots(log: KeyedChangeLog, employee_counts: DataFrame, batch_id: int = 0) -> None:
    """Upsert each company's latest valid snapshot of a batch into the current company size table."""
    log.write(latest_snapshots(employee_counts), batch_id)


def snapshot_order() -> Column:
    """Which snapshot of a company is the latest; pass it to ``compact`` as well."""
    return F.struct("time_recorded", "employee_count", "follower_count")


def current_company_sizes(log: KeyedChangeLog) -> DataFrame:
    """Per company, the latest snapshot over all batches, however late its batch came,
    and the number of snapshots seen."""
    return log.current(snapshot_order())


def run_employee_counts_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current company sizes, written to a current-state table by an upsert and read back."""
    log = company_size_log(spark, new_work_dir(spark, "company-sizes"))
    upsert_latest_snapshots(log, Layers(spark, root).silver("employee_counts"))
    return current_company_sizes(log)
