"""Stream CSV lines into the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from daicho.operators.landing import find_invalid_lines, parse_lines
from daicho.plans.intake import LANDED_LINES
from daicho.schemas import LINES, TEXT, TableSpec, required
from daicho.streaming.base import StreamJob

QUARANTINE = TableSpec("quarantine", LINES.fields + required(TEXT, "fault"))


class LineLanding(StreamJob):
    """Routes valid lines to a typed landing table and invalid lines to a quarantine table.

    Both are Spark file sinks, whose commit logs guarantee exactly-once output across restarts.
    """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        outputs = {
            LANDED_LINES.name: parse_lines(stream, "file_path", "line_no"),
            QUARANTINE.name: find_invalid_lines(stream),
        }
        return {
            name: df.writeStream.format("parquet").option("path", f"{self.root}/{name}")
            for name, df in outputs.items()
        }

    def landed(self) -> DataFrame:
        return self._read(LANDED_LINES)

    def quarantined(self) -> DataFrame:
        return self._read(QUARANTINE)

    def result(self) -> DataFrame:
        """Return every line with its ``outcome``: either ``landed`` or its validation error."""
        landed = self.landed().withColumn("outcome", lit("landed"))
        return landed.unionByName(
            self.quarantined().withColumnRenamed("fault", "outcome"),
            allowMissingColumns=True,
        )

    def _read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(f"{self.root}/{spec.name}")
