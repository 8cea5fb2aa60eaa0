"""Streaming ingestion of incoming files and responses into the bronze tables."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.joins import semi_join
from hirelake.schema import DELIVERY_SCHEMA, POSTING_COLUMNS
from hirelake.sources import feeds, history_csv
from hirelake.streaming.base import MicroBatchJob


class LatestDocumentJob(MicroBatchJob):
    """Maintains the rows of the latest usable document per key, regardless of arrival order.

    The state holds only that document's ordering columns. Each batch contains the incoming
    documents and the latest document id for each of their keys, and only documents matching those
    ids are loaded. The ``audit`` table records whether each document was usable, and if not, why.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        order: Sequence[str],
    ):
        super().__init__(spark, folder)
        self._keys = list(keys)
        self._order = list(order)
        self._id = order[-1]
        self.audit = self.table("audit", [self._id])
        self.rows = self.table("rows", keys)

    @abstractmethod
    def inspect(self, documents: DataFrame) -> DataFrame:
        """Add validation results to the documents."""

    @abstractmethod
    def is_usable(self) -> Column:
        """Return a predicate that matches inspected documents that can be loaded."""

    @abstractmethod
    def report(self, inspected_df: DataFrame) -> DataFrame:
        """Return one audit row per distinct document."""

    @abstractmethod
    def load(self, inspected_df: DataFrame) -> DataFrame:
        """Extract rows from usable documents, including their key columns."""

    def prepare(self, source: DataFrame) -> DataFrame:
        documents = self.inspect(source)
        latest_id = F.max(F.struct(*self._order))[self._id].alias("standing")
        latest_ids_df = (
            documents.filter(self.is_usable()).groupBy(self._keys).agg(latest_id)
        )
        return documents.unionByName(latest_ids_df, allowMissingColumns=True)

    def update(self, batch: DataFrame, revision: int) -> None:
        documents = batch.filter(F.isnull("standing")).drop("standing")
        latest_ids_df = batch.filter(F.isnotnull("standing")).select(
            F.col("standing").alias(self._id)
        )
        latest_documents = semi_join(documents, latest_ids_df, [self._id])
        self.audit.upsert(revision, self.report(documents))
        self.rows.upsert(
            revision, self.load(latest_documents), touched=latest_documents
        )


class HistoryFiles(LatestDocumentJob):
    """Streams deliveries into the history table. A redelivery replaces its file's rows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, history_csv.FILE_KEY, history_csv.DELIVERY_ORDER
        )

    def inspect(self, documents: DataFrame) -> DataFrame:
        return history_csv.with_status(documents)

    def is_usable(self) -> Column:
        return history_csv.is_accepted()

    def report(self, inspected_df: DataFrame) -> DataFrame:
        return inspected_df.select(*self._keys, *self._order, "status")

    def load(self, inspected_df: DataFrame) -> DataFrame:
        return history_csv.read_postings(inspected_df.select(DELIVERY_SCHEMA.names))

    def read(self) -> DataFrame:
        return self.rows.read().select("file_id", *POSTING_COLUMNS)


class CurrentSnapshot(LatestDocumentJob):
    """Streams responses into the current table. A usable response replaces its board's rows."""

    def __init__(self, spark: SparkSession, folder: str, boards: DataFrame):
        super().__init__(spark, folder, ["board_id"], feeds.RESPONSE_ORDER)
        self._boards = boards

    def inspect(self, documents: DataFrame) -> DataFrame:
        return feeds.parse_responses(documents)

    def is_usable(self) -> Column:
        return feeds.is_ok()

    def report(self, inspected_df: DataFrame) -> DataFrame:
        return feeds.get_parsed_outcomes(inspected_df).dropDuplicates(["response_id"])

    def load(self, inspected_df: DataFrame) -> DataFrame:
        return feeds.extract_postings(
            feeds.get_latest_usable_responses(inspected_df), self._boards
        ).drop("fetched_at")

    def read(self) -> DataFrame:
        return self.rows.read()
