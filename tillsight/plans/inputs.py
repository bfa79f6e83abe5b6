"""Named accessors for the input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.prepare import filter_status
from tillsight.sources.tables import load_table


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.data_dir, name)

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def completed(self) -> DataFrame:
        return filter_status(self.payments)

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @property
    def status_updates(self) -> DataFrame:
        return self.table("status_updates")

    def feed_lines(self, feed: str) -> DataFrame:
        """Return the raw CSV lines received for the given feed."""
        return self.table("csv_lines").filter(F.col("feed") == feed).drop("feed")
