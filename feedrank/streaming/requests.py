"""Streaming job that serves recommendation requests."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from feedrank.ml.recommender import Recommender
from feedrank.operators.requests import CHECKED_REQUESTS, rejected, with_status
from feedrank.schemas import DOUBLE, INT, LONG, schema_of
from feedrank.sources.folders import Folder
from feedrank.sources.tables import Table
from feedrank.streaming.job import StreamJob

RESPONSES_SCHEMA = schema_of(
    request_id=LONG, rank=INT, user_id=LONG, post_id=LONG, score=DOUBLE
)


class RequestServingJob(StreamJob):
    """Serves valid requests and writes invalid ones to a separate table.

    Requests are deduplicated without a watermark, so duplicates are dropped no matter how late they arrive.
    `read_likes` is called for every micro-batch, so a post stops being served as soon as its like is stored.
    """

    def __init__(
        self,
        folder: Folder,
        recommender: Recommender,
        read_likes: Callable[[], DataFrame],
    ):
        super().__init__(folder)
        self.recommender = recommender
        self.read_likes = read_likes
        self.responses = Table(folder / "responses", RESPONSES_SCHEMA)
        self.rejected = Table(folder / "rejected_requests", CHECKED_REQUESTS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["request_id"])

    def write(self, batch_df: DataFrame, label: str) -> None:
        validated_df = with_status(batch_df, self.recommender.users)
        self.rejected.append(rejected(validated_df), label)
        self.responses.append(
            replace(self.recommender, likes=self.read_likes()).for_requests(
                validated_df
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.responses.read()
