"""File-based input tables for streaming tests."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import make_arrow_table
from tests.interruptions import stop_at_call
from tracelake.sources.inputs import TABLE_SCHEMAS, Inputs


class StreamingSource:
    """Streaming file source. Each ``deliver`` call appends one Parquet file to each given table."""

    def __init__(self, spark, base_dir):
        self.folder = str(base_dir)
        self._numbers = count()
        self.inputs = Inputs(spark, self.folder)
        self.deliver(**dict.fromkeys(TABLE_SCHEMAS, ()))

    def deliver(self, **tables):
        for name, rows in tables.items():
            table_dir = Path(self.inputs.path(name))
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(TABLE_SCHEMAS[name], rows), table_dir / ".arriving"
            )
            (table_dir / ".arriving").rename(
                table_dir / f"{next(self._numbers)}.parquet"
            )

    def deliver_roughly(self, start, sink, **tables):
        """Stream rows in two batches. Fail the second between sink write and checkpoint commit, then restart."""
        self.deliver(**{name: rows[::2] for name, rows in tables.items()})
        start().awaitTermination()
        assert not sink.read().isEmpty()
        self.deliver(**{name: rows[1::2] for name, rows in tables.items()})
        with stop_at_call(sink, "append", 1, afterwards=True):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                start().awaitTermination()
        start().awaitTermination()
