"""A folder of Parquet tables with the raw trip data used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import use_utc_timezone
from tripmart.sources import archive
from tripmart.sources.filesystem import escape_glob
from tripmart.sources.scratch import new_folder
from tripmart.sources.warehouse import ScratchWarehouse, Warehouse


class Dataset:
    """Reader for ``<folder>/<name>.parquet`` tables. Sets the session time zone to UTC."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = use_utc_timezone(spark)
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(escape_glob(f"{self.folder}/{name}.parquet"))
        ntz_columns = [
            column for column, dtype in df.dtypes if dtype == "timestamp_ntz"
        ]
        return df.withColumns(
            {column: F.col(column).cast("timestamp") for column in ntz_columns}
        )

    def zone_trips(self) -> DataFrame:
        """Read raw zone-layout records with their delivery's ``file_month`` and ``received_at``."""
        return self.table("zone_trips")

    def late_zone_trips(self) -> DataFrame:
        """Read follow-up deliveries of late, duplicate and corrected zone-layout records."""
        return self.table("late_zone_trips")

    def gps_trips(self) -> DataFrame:
        """Read raw GPS-layout records with their delivery's ``file_month`` and ``received_at``."""
        return self.table("gps_trips")

    def zone_lookup(self) -> DataFrame:
        return self.table("zone_lookup")

    def zone_lookup_editions(self) -> DataFrame:
        return self.table("zone_lookup_editions")

    def zone_outlines(self) -> DataFrame:
        return self.table("zone_outlines")

    def landing_folder(self) -> str:
        """Restore the archived CSV files into a new folder."""
        files = self.table("trip_files")
        lines = self.table("trip_file_lines")
        return archive.restore_landing_folder(files, lines)

    def zone_file(self) -> str:
        """Restore the zone lookup as a CSV file."""
        return archive.restore_zone_file(self.zone_lookup())

    def delivery_folder(self, batches: int) -> tuple[str, int]:
        """Return a folder with enough zone-layout files for ``batches``, and its file count.

        The source table is reused if it is a flat folder with enough files; otherwise it is copied.
        """
        df = self.table("zone_trips")
        files = df.inputFiles()
        if len(files) >= batches and all(
            f.split("/")[-2] == "zone_trips.parquet" for f in files
        ):
            return f"{self.folder}/zone_trips.parquet", len(files)
        cores = self.spark.sparkContext.defaultParallelism
        return archive.restore_delivery_files(df, batches * cores)

    def new_warehouse(self) -> Warehouse:
        """Create an empty warehouse in scratch space for the lifetime of the session."""
        return ScratchWarehouse(self.spark, new_folder(self.spark, "warehouse"))
