"""Streaming ingestion of tracking files."""

from pyspark.sql import DataFrame

from pitchlake.schemas import ARRIVALS, to_ddl
from pitchlake.session import parallelism
from pitchlake.sources.landing import LandingZone
from pitchlake.sources.warehouse import Warehouse
from pitchlake.streaming.job import StreamJob
from pitchlake.tracking.ingest import FolderIngest, Ingest

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class TrackingStream(StreamJob):
    """Consumes a landing zone's arrival notifications and runs ingestion once per micro-batch.

    The ingest log retains decisions and pending files indefinitely, so a verified file corrects its
    game however late it arrives, and replaying a batch is a no-op.
    """

    schema = ARRIVALS

    def __init__(self, landing_zone: LandingZone, warehouse: Warehouse):
        super().__init__(
            landing_zone.spark,
            landing_zone.notices_dir,
            f"{warehouse.root}/ingest_progress",
        )
        self.ingest = Ingest(landing_zone, warehouse)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ingest.load(batch_df)


class FolderStream(StreamJob):
    """Monitors a directory of tracking files and runs ingestion whenever a new file appears.

    Spark's file source detects new files but emits no row for an empty one. A micro-batch therefore
    only triggers the ingest job, which lists the directory itself.
    """

    schema = {
        "path": "string",
        "modificationTime": "timestamp",
        "length": "bigint",
        "content": "binary",
    }

    def __init__(self, landing_zone: LandingZone, warehouse: Warehouse):
        super().__init__(
            landing_zone.spark, landing_zone.root, f"{warehouse.root}/folder_progress"
        )
        self.ingest = FolderIngest(landing_zone, warehouse)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ingest.load_landed()

    def _source(self) -> DataFrame:
        # Spark runs one listing task per file in a batch, capped by this session config.
        self.spark.conf.set(_LISTING_PARALLELISM_CONF, parallelism(self.spark))
        reader = self.spark.readStream.format("binaryFile").schema(to_ddl(self.schema))
        # The default maxFileAge would skip files more than a week older than the newest file.
        return reader.load(
            self.inbox, recursiveFileLookup=True, maxFileAge="36500d"
        ).select("path")
