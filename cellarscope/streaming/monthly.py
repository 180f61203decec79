"""Run jobs that depend on month order, either on a live feed or as a backfill."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarscope.runtime import cached
from cellarscope.sources.outputs import OutputFolder
from cellarscope.streaming.feed import deduplicate_messages
from cellarscope.streaming.runner import start

MONTH_COLUMN = "month_start"


def get_distinct_months(rows: DataFrame) -> list[date]:
    """Return the distinct months in chronological order."""
    return sorted(month for (month,) in rows.select(MONTH_COLUMN).distinct().collect())


@dataclass(frozen=True)
class MonthlyJob:
    """A message stream with a ``month_start`` column, paired with its batch handler.

    Attributes:
        process: Called with a deduplicated batch and its increasing batch ID. The last batch may
            be reprocessed after a restart. Called at least once, possibly with an empty batch.
    """

    messages: DataFrame
    process: Callable[[DataFrame, int], None]
    output: OutputFolder

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Process the messages as micro-batches in arrival order."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df, fill=True):
                self.process(batch_df, batch_id)

        writer = deduplicate_messages(self.messages).writeStream.foreachBatch(
            process_batch
        )
        return start(writer, self.output, interval)

    def replay(self) -> None:
        """Process a backlog month by month, so results are independent of file order and count.

        The stream is first staged, in bounded batches, into a table partitioned by month. A rerun
        with the same output skips completed batches and months, and ingests no new messages once
        monthly processing has started.
        """
        staging_table = self.output.table("arrived")
        monthly_table = self.output.table("by_month")
        if not monthly_table.exists():
            staging_table.declare(self.messages.schema)
            writer = deduplicate_messages(self.messages).writeStream.foreachBatch(
                staging_table.append
            )
            start(writer, self.output, None).awaitTermination()
            monthly_table.replace(staging_table.read(), partition_by=[MONTH_COLUMN])

        backlog_df = monthly_table.read()
        progress_journal = self.output.journal("months")
        months = get_distinct_months(backlog_df) or [None]
        for batch_id in range(progress_journal.count(), len(months)):
            self.process(
                backlog_df.filter(F.col(MONTH_COLUMN) == F.lit(months[batch_id])),
                batch_id,
            )
            progress_journal.add({"month": str(months[batch_id])})
