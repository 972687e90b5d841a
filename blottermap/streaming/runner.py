"""Run streaming queries with exactly-once writes to the warehouse."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blottermap.storage.scratch import checkpoint
from blottermap.storage.warehouse import Change, Table, Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    build_changes: Callable[[DataFrame], Sequence[Change]],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits the result of ``build_changes`` for each micro-batch.

    ``every`` is a trigger interval such as ``"5 minutes"``. Without it, the query processes all available input and
    stops. The batch ID is committed with the data to detect batches replayed after a restart. The streaming
    checkpoint is stored inside the warehouse so that it stays in sync with the committed batch IDs.
    """
    batch_id_key = f"{name}_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.marks.get(batch_id_key, -1):
            # Already committed, but stateful operators must still process the batch to rebuild the same state.
            batch_df.write.format("noop").mode("append").save()
        else:
            warehouse.commit(build_changes(batch_df), marks={batch_id_key: batch_id})

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=warehouse.folder.path_of(f"_streams/{name}"))


def merge_into(
    warehouse: Warehouse,
    table: Table,
    batch_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> Change:
    """Return a change that overwrites the batch's partitions with ``merge_fn(existing_rows, batch_df)``."""
    if not warehouse.folders(table.name):
        return table.replace(
            table.clustered(merge_fn(warehouse.read(table.name), batch_df))
        )
    batch_df = checkpoint(batch_df)
    affected_partitions = table.partitions_of(batch_df)
    merged_df = merge_fn(
        warehouse.read_partitions(table.name, affected_partitions), batch_df
    )
    return table.replace_partitions(affected_partitions, table.clustered(merged_df))
