"""Keeping a table current from a stream of broker records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators import broker as B
from rowtide.operators import changes as C
from rowtide.streaming.jobs import TableStream
from rowtide.streaming.versions import read_batches


@dataclass
class BrokerTableStream(TableStream):
    """A streamed target fed by broker records; its key may have several columns.

    Each key keeps its record with the highest offset, so the table does not depend on how records fall
    into batches, in what order they come, or how often.
    """

    @property
    def change_schema(self) -> str:
        return super().change_schema.replace("_pos BIGINT", "_pos STRUCT<offset: BIGINT, partition: INT>")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decoded = B.decode_keyed(batch, self.spec).persist()
        try:
            self._write(B.rejected(decoded), "quarantine", batch_id)
            self._write(C.apply_changes(B.keyed_changes(decoded, self.spec), self.spec.keys, deletes=self.deletes), "changes", batch_id)
        finally:
            decoded.unpersist()
        self._compact_after(batch_id)

    def quarantine(self) -> DataFrame:
        """Each malformed record once, with topic, partition, offset and reason."""
        schema = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY, reason STRING"
        rows = read_batches(self.spark, f"{self.path}/quarantine", schema)
        return rows.groupBy(*B.RECORD).agg(*[F.first(c).alias(c) for c in ("timestamp", "key", "value", "reason")])
