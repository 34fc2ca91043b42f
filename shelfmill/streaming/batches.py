"""Shared helpers for the streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfmill.functions.sql import listed, quoted
from shelfmill.operators.relational import aggregate, extend


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch(df, batch_id)`` and resumes from ``checkpoint``."""
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input in as many micro-batches as needed, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_one_batch(writer: DataStreamWriter) -> None:
    """Process the next micro-batch and stop, leaving the remaining input for a restart.

    The trigger fires once at startup and has a 100-year interval, so the query is stopped while
    it is idle and no write is interrupted.
    """
    query = writer.trigger(processingTime="36500 days").start()
    try:
        while query.lastProgress is None and not query.awaitTermination(0.05):
            pass
    finally:
        query.stop()


def deduplicate_stream(
    stream: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Emit the first row for each key once. Requires update mode; keys never expire from state.

    ``dropDuplicates`` keeps an arbitrary row from the key's first batch and shuffles every row of
    a hot key to one task. An aggregation picks the first by ``order_by`` and combines map-side.
    All rows in a batch share its timestamp, even on replay, so a key is new if and only if it has
    been seen at a single timestamp.
    """
    value_cols = [name for name in stream.columns if name != key]
    state_df = aggregate(
        extend(stream, _batch_time="current_timestamp()"),
        [key],
        _first=f"min_by(struct({listed(value_cols)}), struct({listed(order_by)}))",
        _is_new="min(_batch_time) = max(_batch_time)",
    )
    return state_df.where("_is_new").selectExpr(quoted(key), "_first.*")
