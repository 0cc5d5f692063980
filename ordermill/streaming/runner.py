"""Write a stream to a table store with exactly-once micro-batch semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordermill.frames import create_local_dataframe
from ordermill.sources.scratch import materialize, scratch_scope
from ordermill.sources.store import Draft, TableStore


def create_stream_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer that triggers every ``interval``, or uses ``availableNow`` if no interval is given."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def empty_batch_like(stream: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the stream's schema, for creating a table before any data arrives."""
    return create_local_dataframe(stream.sparkSession, [], stream.schema)


def start_stream_to_store(
    stream: DataFrame,
    store: TableStore,
    apply_batch: Callable[[Draft, DataFrame], None],
    interval: str | None = None,
    stateful: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that publishes one release per micro-batch, with the changes ``apply_batch`` made to the draft.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is detected and
    skipped. The checkpoint is kept inside the store, because the two are only valid together.

    A ``stateful`` batch is always materialized first, even on replay, because its state must advance exactly once.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), store.draft() as draft:
            if stateful:
                batch_df = materialize(batch_df, reader=store.spark)
            last_batch_id = draft.marks.get("batch_id", -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"{store.root} is at batch {last_batch_id}, but its checkpoint only at {batch_id}"
                )
            if batch_id > last_batch_id:
                apply_batch(draft, batch_df)
                draft.publish(batch_id=batch_id)

    writer = create_stream_writer(stream, f"{store.root}/checkpoint", interval)
    return writer.outputMode(output_mode).foreachBatch(publish_batch).start()
