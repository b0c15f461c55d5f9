"""Ingest job: loads landed responses into archive entries, routes, searches, snapshots and audit rows.

A run's audit row is written last and acts as its commit marker. Until it exists, every ingest retries the run,
and each step appends only the missing rows. An interruption at any point therefore never loses or duplicates data.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, to_date

from farelake.functions.times import timestamp_literal, utc_now
from farelake.jobs.loading import BatchLoad
from farelake.operators.archive import build_archive_entries
from farelake.operators.ingest import (
    get_first_failures,
    get_outstanding_requests,
    build_run_audit,
    get_run_start_times,
    filter_storable_responses,
)
from farelake.operators.offers import is_valid
from farelake.operators.responses import (
    OFFER_KEY,
    deduplicate_responses,
    parse_responses,
    parse_responses_with_offers,
)
from farelake.parallel import run_in_parallel
from farelake.schemas import REQUEST_KEY, RESPONSE_KEY
from farelake.sources.scratch import ScratchFolder, materialize
from farelake.sources.store import FareStore
from farelake.sources.tables import collected_between


@dataclass(frozen=True)
class IngestReport:
    """The audit rows appended by one ingest."""

    runs: DataFrame

    @property
    def failed_runs(self) -> DataFrame:
        """The runs that stopped at a failed search. These don't block other runs."""
        return self.runs.where(col("status") == "error")


class IngestBatch:
    """The responses of complete runs that have no audit row yet, in the format returned by ``explode_offers``.

    Rows are staged once, with the raw text alongside the typed offers, so every step except archiving reads
    only narrow columns. ``retry_filter`` selects the part of the store that a previous attempt at these runs
    could have written to. Set ``archived`` for responses replayed from the archive, to skip archiving them again.
    """

    def __init__(
        self,
        store: FareStore,
        scratch: ScratchFolder,
        rows: DataFrame,
        retry_filter: Column,
        archived: bool = False,
    ):
        self.store = store
        self.within = retry_filter
        self._rows, self._load = run_in_parallel(
            store.spark, lambda: scratch.table(rows), lambda: BatchLoad(store)
        )
        self.answers = self._rows.where(col("offer_pos") == 0)
        self._scratch = scratch
        self._archived = archived

    @cached_property
    def failures(self) -> DataFrame:
        """The first failed search of each run, if any."""
        return self._scratch.table(get_first_failures(self.answers))

    @cached_property
    def storable(self) -> DataFrame:
        """The responses to store: those that precede any failure in their run."""
        return filter_storable_responses(self.answers, self.failures)

    @cached_property
    def offers(self) -> DataFrame:
        """The valid and rejected offers from the storable responses."""
        columns = (
            *OFFER_KEY,
            *REQUEST_KEY,
            "collected_at",
            "fare",
            "reject_reason",
            "offer",
        )
        return self._scratch.table(
            filter_storable_responses(self._rows, self.failures).select(*columns)
        )

    def commit(self, runs: DataFrame, now: datetime | None = None) -> IngestReport:
        """Write the batch, mark ``runs`` as complete, and record the attempt.

        If a write fails, the error is recorded for each run and re-raised, and the runs remain pending.
        """
        attempts = self.store.ingest_attempts
        attempted_at = timestamp_literal(now or utc_now())
        try:
            self._store_answers()
            _, audit = run_in_parallel(
                self.store.spark,
                self._store_snapshots,
                lambda: self._scratch.table(self.audit(runs)),
            )
            report = self._log_runs(audit, now)
        except Exception as exc:
            outcome = {
                "status": "error",
                "rows_written": 0,
                "still_pending": True,
                "write_error": _get_error_message(exc),
            }
            outcome = {name: lit(value) for name, value in outcome.items()}
            attempts.append(runs.withColumns({**outcome, "attempted_at": attempted_at}))
            raise
        attempts.append(
            report.runs.withColumns(
                {"still_pending": lit(False), "attempted_at": attempted_at}
            )
        )
        return report

    def store_offers(self) -> DataFrame:
        """Write everything except the audit rows, and return the new snapshots.

        Routes and searches are inserted even if all of their offers are malformed.
        """
        self._store_answers()
        return self._store_snapshots()

    def audit(self, runs: DataFrame) -> DataFrame:
        """Return the outcome that each of ``runs`` (``run_id``, ``started_at``) will have once the batch is stored."""
        return build_run_audit(runs, self.failures, self.offers)

    def _store_answers(self) -> None:
        store, storable = self.store, self.storable
        steps = [
            lambda: store.rejected_offers.append_missing(
                self.offers.where(~is_valid()), OFFER_KEY, self.within
            ),
            lambda: self._load.upsert_routes_and_searches(storable),
        ]
        if not self._archived:
            steps.append(
                lambda: store.raw_archive.append_missing(
                    build_archive_entries(storable), RESPONSE_KEY, self.within
                )
            )
        run_in_parallel(store.spark, *steps)

    def _store_snapshots(self) -> DataFrame:
        return self._load.append_snapshots(self.offers, OFFER_KEY, self.within)

    def _log_runs(self, audit: DataFrame, now: datetime | None) -> IngestReport:
        finished_at = greatest("started_at", timestamp_literal(now or utc_now()))
        return IngestReport(
            self.store.ingest_runs.append(audit.withColumn("finished_at", finished_at))
        )


def get_pending_requests(responses: DataFrame, store: FareStore) -> DataFrame:
    """Return the requests whose responses an ingest would store, without copying or shuffling any offers."""
    pending_outcomes = _get_pending_outcomes(responses, store)
    return filter_storable_responses(
        pending_outcomes, get_first_failures(pending_outcomes)
    )


def build_retry_plan(responses: DataFrame, store: FareStore) -> DataFrame:
    """Return the requests to retry because of failures in runs that have no audit row yet."""
    return get_outstanding_requests(_get_pending_outcomes(responses, store))


@contextmanager
def pending_batch(responses: DataFrame, store: FareStore) -> Iterator[IngestBatch]:
    """Yield a batch of the deduplicated responses from runs that have no audit row yet."""
    with ScratchFolder(store.spark) as scratch:
        (logged_runs, retry_filter), deduplicated = run_in_parallel(
            store.spark,
            lambda: _find_previous_attempts(responses, store, scratch),
            lambda: deduplicate_responses(responses),
        )
        yield IngestBatch(
            store,
            scratch,
            parse_responses_with_offers(
                deduplicated.join(logged_runs, "run_id", "left_anti")
            ),
            retry_filter,
        )


def ingest(
    responses: DataFrame, store: FareStore, now: datetime | None = None
) -> IngestReport:
    """Ingest every run in ``responses`` that isn't in the store yet. The input must contain only complete runs.

    A run stops at its first failed search, and the responses before it are stored. Malformed offers are
    quarantined. ``now`` is logged as both the attempt time and the finish time, and defaults to the current time.
    """
    with pending_batch(responses, store) as batch:
        if batch.answers.isEmpty():
            return IngestReport(store.ingest_runs.empty())
        return batch.commit(get_run_start_times(batch.answers), now)


def preview_ingest(responses: DataFrame, store: FareStore) -> IngestReport:
    """Dry-run the ingest: report the outcome of each new run without modifying the store."""
    with pending_batch(responses, store) as batch:
        return IngestReport(
            materialize(batch.audit(get_run_start_times(batch.answers)))
        )


def _find_previous_attempts(
    responses: DataFrame, store: FareStore, scratch: ScratchFolder
) -> tuple[DataFrame, Column]:
    """Return the logged runs in the responses' run id range, and a filter for rows written by previous attempts."""
    collected_date = to_date("collected_at")
    bounds = responses.agg(
        F.min("run_id"), F.max("run_id"), F.min(collected_date), F.max(collected_date)
    )
    min_run_id, max_run_id, min_date, max_date = bounds.first()
    # Few logged runs fall in this range. Materializing them gives Spark their size, so it can exclude them without shuffling response bodies.
    in_run_range = col("run_id").between(min_run_id, max_run_id)
    logged_runs = scratch.table(
        store.ingest_runs.read().where(in_run_range).select("run_id")
    )
    return logged_runs, in_run_range & collected_between(min_date, max_date)


def _get_pending_outcomes(responses: DataFrame, store: FareStore) -> DataFrame:
    return materialize(
        store.ingest_runs.missing(
            parse_responses(responses).drop("content").distinct(), ["run_id"]
        )
    )


def _get_error_message(exc: Exception) -> str:
    """Return the exception message without the stack frames that JVM errors include in their text."""
    lines = [line for line in str(exc).splitlines() if not line.startswith("\t")]
    return "\n".join(lines) or type(exc).__name__
