"""Run a batch computation over the completed event-time range of a stream.

The *horizon* is a custom watermark: the stream's latest ``ts`` minus the allowed lateness. Spark's
own watermark advances only after a batch, so it would load an entire backlog into the state store
just to evict it again. The horizon advances first: rows behind it are finalised immediately by
batch code, and only rows ahead of it are buffered. Each buffered row is written once, to its
batch's directory, which is read while the horizon crosses its time range and then evicted. Times
are in microseconds.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import from_micros, micros, to_micros
from tickloom.sources.commits import CommitLog
from tickloom.sources.files import append, filter_new_rows, write_table
from tickloom.streaming.runner import for_each_batch

logger = logging.getLogger(__name__)

# Sentinel event time for a feed with no rows yet; earlier than any real timestamp.
NOT_STARTED = -(2**61)


class HorizonResult(NamedTuple):
    """Finalised results, plus optional state rows in the stream's schema to carry forward."""

    finished: DataFrame
    carried: DataFrame | None = None


@dataclass(frozen=True)
class HorizonJob:
    """A computation that runs each time the horizon advances.

    ``finish(df, prev_horizon, horizon)`` returns the results finalised since ``prev_horizon``. It
    receives all rows from ``needed_from(prev_horizon)`` up to the horizon, including duplicates.
    Rows it carries forward must have event time ``horizon + 1`` and are passed back on the next
    advance. Results must be unique by ``key``.

    ``feeds`` holds one row predicate per input feed; the slowest feed determines the horizon. Late
    rows, which arrive behind the horizon, are also passed to ``on_late``.
    """

    finish: Callable[[DataFrame, int, int], HorizonResult]
    needed_from: Callable[[int], int]
    key: Sequence[str]
    partition_by: str | None = None
    feeds: Sequence[Column] = ()
    on_late: Callable[[DataFrame], None] | None = None

    def start(
        self,
        df: DataFrame,
        wait: timedelta,
        output: str,
        checkpoint: str,
        every: timedelta | None,
    ) -> StreamingQuery:
        """Start a query that appends each result to the Parquet table ``output`` exactly once."""
        commit_log = CommitLog(df.sparkSession, f"{checkpoint}/waiting")
        runner = _HorizonJobRunner(self, micros(wait), output, commit_log)
        return for_each_batch(df, runner.advance, checkpoint, every)


def _ts_between(start: int, end: int) -> Column:
    return F.col("ts").between(from_micros(F.lit(start)), from_micros(F.lit(end)))


@dataclass
class _HorizonJobRunner:
    """Micro-batch handler for a single run of a job.

    The commit log tracks each feed's maximum event time (``fronts``) and each buffer directory's
    event-time range (``spans``).
    """

    job: HorizonJob
    wait: int
    output: str
    log: CommitLog
    is_first_batch: bool = True

    def advance(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.log.progress.get("batch", -1):
            return
        if batch_id and "batch" not in self.log.progress:
            raise ValueError(
                "the checkpoint lacks this job's waiting rows; start with a new one"
            )
        feeds = self.job.feeds or [F.lit(True)]
        ts = to_micros("ts")
        prev_max_ts = self.log.progress.get("fronts", [NOT_STARTED] * len(feeds))
        prev_horizon = min(prev_max_ts) - self.wait
        ts_aggs = [F.min(ts), *[F.max(F.when(feed, ts)) for feed in feeds]]
        n_late, min_ts, *batch_max_ts = batch.agg(
            F.count_if(ts < prev_horizon), *ts_aggs
        ).first()
        feed_max_ts = [
            old if new is None else max(old, new)
            for old, new in zip(prev_max_ts, batch_max_ts)
        ]
        horizon = min(feed_max_ts) - self.wait
        if n_late:
            logger.warning(
                "%d rows of batch %d came behind the horizon", n_late, batch_id
            )
            if self.job.on_late:
                self.job.on_late(batch.filter(ts < prev_horizon))

        # Write results before committing the horizon, so a failure in between replays the batch.
        carried = self._publish(batch, prev_horizon, horizon)
        retain_from = self.job.needed_from(horizon)
        spans = {
            write_dir: span
            for write_dir, span in self._spans.items()
            if span[1] >= retain_from
        }
        if min_ts is not None:
            max_ts = max(value for value in batch_max_ts if value is not None)
            spans |= self._keep(batch, max(min_ts, retain_from), max_ts)
        if carried is not None:
            spans |= self._keep(carried, horizon + 1, horizon + 1)
        progress = {"batch": batch_id, "fronts": feed_max_ts, "spans": spans}
        self.log.publish({write_dir: write_dir for write_dir in spans}, progress)
        self.is_first_batch = False

    @property
    def _spans(self) -> dict[str, list[int]]:
        return self.log.progress.get("spans", {})

    def _publish(
        self, batch: DataFrame, prev_horizon: int, horizon: int
    ) -> DataFrame | None:
        if horizon == prev_horizon and self.log.number:
            return None
        ready_dirs = [
            write_dir
            for write_dir, (start, _) in self._spans.items()
            if start <= horizon
        ]
        ready_paths = [f"{self.log.data}/{write_dir}" for write_dir in ready_dirs]
        df = batch.unionByName(
            batch.sparkSession.read.schema(batch.schema).parquet(*ready_paths)
        )
        job_input = df.filter(_ts_between(self.job.needed_from(prev_horizon), horizon))
        results, carried = self.job.finish(job_input, prev_horizon, horizon)
        if self.is_first_batch:
            # Only the first batch can have been fully or partially written by a previous run.
            results = filter_new_rows(
                results, self.output, self.job.key, self.job.partition_by
            )
        append(results, self.output, self.job.partition_by)
        return carried

    def _keep(self, df: DataFrame, start: int, end: int) -> dict[str, list[int]]:
        if start > end:
            return {}
        write_dir = self.log.new_write()
        write_table(df.filter(_ts_between(start, end)), f"{self.log.data}/{write_dir}")
        return {write_dir: [start, end]}
