"""Write a stream to a table store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources import catalog
from reelmart.sources.inputs import stream_table
from reelmart.sources.store import Load, open_store


class StreamJob:
    """A named streaming job that reads from ``data_dir`` and writes to the store at ``output_dir``.

    By default it processes all available files and stops, which suits scheduled runs. With a
    trigger ``interval`` such as ``"1 minute"`` it keeps running. ``files_per_batch`` limits the
    number of files per micro-batch.
    """

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        *,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ):
        self.name = name
        self.store = open_store(spark, output_dir)
        self._data_dir = data_dir
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self.files_per_batch = files_per_batch

    def source(self, table_name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_table(
            self.store.spark, self._data_dir, table_name, self.files_per_batch
        )

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[Load, DataFrame], None],
        after_batch: Callable[[], None] = lambda: None,
    ) -> None:
        """Call ``process_batch`` on each micro-batch of ``stream_df`` and publish its writes.

        On restart, Spark may replay the last batch with the same batch ID. The store records the
        last published ID, so an already published batch is skipped. The checkpoint is kept inside
        the store so the two are retained and moved together. Attached catalog databases are synced
        after every batch.
        """

        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            if not self.store.has_published(self.name, str(batch_id)):
                with self.store.load(self.name, str(batch_id)) as load:
                    process_batch(load, batch_df)
            catalog.sync_databases(self.store)
            after_batch()

        query = (
            stream_df.writeStream.foreachBatch(process_batch_once)
            .option("checkpointLocation", self.store.root / f"_checkpoints/{self.name}")
            .trigger(**self._trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
