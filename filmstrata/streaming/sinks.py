"""Streaming sinks that write to warehouse tables with exactly-once semantics across restarts.

Each query's checkpoint is stored in its table's directory. With a trigger `interval`, such as
'1 minute', a query runs until stopped; otherwise, it processes the available data and terminates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from filmstrata.functions.names import quoted
from filmstrata.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]

_BATCH_LABEL_PREFIX = "batch."


def _build_stream_writer(
    stream_df: DataFrame, table_path: str, interval: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{table_path}/checkpoint"
    )
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


class AppendTable:
    """An append-only streaming sink.

    One query can feed several tables so that they commit together. Each is a view over
    `backing_table` that filters on its `part` and selects its own `columns`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        backing_table: str,
        part: str,
        columns: Sequence[str],
    ):
        self._warehouse = warehouse
        self._table = table
        self._shared = backing_table
        source = warehouse.sql_name(backing_table)
        select_list = ", ".join(map(quoted, columns))
        self._statement = f"SELECT {select_list} FROM {source} WHERE part = '{part}'"

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that appends `stream_df`, routing rows by the `part` column."""
        warehouse = self._warehouse
        table_path = self._warehouse.path(self._shared)
        warehouse.create_layer(self._shared.split(".")[0])
        writer = _build_stream_writer(stream_df, table_path, interval)
        name = warehouse.sql_name(self._shared)
        return writer.toTable(name, warehouse.file_format, path=f"{table_path}/rows")

    def publish(self) -> None:
        """Register the table's view in the catalog. Call this after the query has started."""
        self._warehouse.publish_view(self._table, self._statement)

    def read(self) -> DataFrame:
        """Return the rows of all committed micro-batches."""
        self._warehouse.spark.catalog.refreshTable(
            self._warehouse.sql_name(self._shared)
        )
        return self._warehouse.spark.sql(self._statement)

    def settle(self) -> DataFrame:
        """Return the final rows after the query terminates."""
        return self.read()


class UpsertTable:
    """A streaming sink that upserts each micro-batch, replacing all rows with matching keys.

    See `Warehouse.upsert` for `keys` and `live`. A committed batch is immediately visible to
    anyone reading the table by name.
    """

    def __init__(
        self, warehouse: Warehouse, table: str, keys: Sequence[str], live: str = "true"
    ):
        self._warehouse = warehouse
        self._table = table
        self._keys = keys
        self._live = live

    def follow(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        handler: BatchHandler | None = None,
    ) -> StreamingQuery:
        """Start an update-mode query that passes each batch to `handler` (default: `upsert`)."""
        writer = _build_stream_writer(
            stream_df, self._warehouse.path(self._table), interval
        )
        return writer.outputMode("update").foreachBatch(handler or self.upsert).start()

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch atomically. Replaying it after a restart is idempotent.

        Batch 0 overwrites the table, since the query also starts with empty state.
        """
        label = f"{_BATCH_LABEL_PREFIX}{batch_id}"
        if batch_id == 0:
            self._warehouse.overwrite(batch_df.filter(self._live), self._table, label)
        else:
            self._warehouse.upsert(batch_df, self._table, self._keys, label, self._live)

    def last_batch(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        label = self._warehouse.label(self._table)
        return (
            int(label.removeprefix(_BATCH_LABEL_PREFIX))
            if label.startswith(_BATCH_LABEL_PREFIX)
            else -1
        )

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._warehouse.read(self._table)

    def settle(self) -> DataFrame:
        """Compact the table into one version after the query terminates, and return its rows."""
        return self._warehouse.fold(self._table)
