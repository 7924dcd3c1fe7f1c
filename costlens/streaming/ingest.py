"""Run the line-item reload whenever report-file notices arrive.

Each micro-batch of notices goes through `ingest_changed_files`: months with a
file version the ledger has not seen are re-read whole from their newest
delivery and replaced in the table. The stream checkpoint makes every notice
batch run once, and the ledger makes a replayed batch reload nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from costlens.plans.ingest import ingest_changed_files
from costlens.streaming.changelog import run_to_end


def ingest_stream(
    notices: DataFrame,
    reports: dict[str, DataFrame],
    target: str,
    ledger: str,
    checkpoint: str,
) -> None:
    """Drain the notice stream, reloading affected months after each batch."""

    def reload(batch: DataFrame, batch_id: int) -> None:
        ingest_changed_files(batch.sparkSession, batch, reports, target, ledger, int(batch_id))

    query = (
        notices.writeStream.foreachBatch(reload)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
