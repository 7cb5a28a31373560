"""Raw input tables, stored as `<name>.parquet` files or folders under a common root."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedrank import schemas
from feedrank.sources.folders import Folder

RAW_SCHEMAS = {
    "feed_data": schemas.FEED,
    "user_data": schemas.USERS,
    "post_text": schemas.POSTS,
    "post_vectors": schemas.POST_VECTORS,
    "post_updates": schemas.POST_UPDATES,
    "rec_requests": schemas.REQUESTS,
    "feed_export": schemas.LOG_LINES,
}
BYTES_PER_BATCH = 16 << 30


@dataclass(frozen=True)
class RawTables:
    """Lazily reads the tables in `folder` using their declared schemas."""

    spark: SparkSession
    folder: str

    @property
    def feed(self) -> DataFrame:
        """The interaction log of views and likes. It has no primary key."""
        return self.read("feed_data")

    @property
    def users(self) -> DataFrame:
        return self.read("user_data")

    @property
    def posts(self) -> DataFrame:
        """The catalogue of posts being served."""
        return self.read("post_text")

    @property
    def vectors(self) -> DataFrame:
        return self.read("post_vectors")

    @property
    def updates(self) -> DataFrame:
        """New and edited posts that are not in the catalogue yet."""
        return self.read("post_updates")

    @property
    def requests(self) -> DataFrame:
        return self.read("rec_requests")

    @property
    def log_lines(self) -> DataFrame:
        """Unparsed lines from incoming CSV files containing additional log rows."""
        return self.read("feed_export")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def version(self, *names: str) -> str:
        """Return a short hash that changes whenever a file in these tables is added, removed or rewritten."""
        files = [
            file
            for name in names
            for file in Folder(self.spark, self.path(name)).files()
        ]
        return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()[:16]

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read a table as a stream that also picks up files added later."""
        reader = self.spark.readStream.schema(RAW_SCHEMAS[name]).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        # The streaming file source rejects a single file path but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def validate(self, *names: str) -> None:
        """Validate the stored schemas against the declared ones; a missing column would otherwise read as null."""
        for name in names:
            df = self.spark.read.parquet(self.path(name))
            schemas.require_schema(df, RAW_SCHEMAS[name], name)
