"""Reading the landed feed tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

from wardline.sources.landing import FEED_TABLES, accepted_lines


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The four landed feeds and the list of landed files, as DataFrames."""

    visit: DataFrame
    patient: DataFrame
    hospital: DataFrame
    diagnosis: DataFrame
    landed_files: DataFrame
    # Optional condition on accepted visit lines (for example a landing-day cut).
    visit_filter: Column | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Feeds":
        return cls(
            **{feed: read_table(spark, folder, table) for feed, table in FEED_TABLES.items()},
            landed_files=read_table(spark, folder, "landed_files"),
        )

    def lines(self, feed: str) -> DataFrame:
        return getattr(self, feed)

    def accepted(self, feed: str) -> DataFrame:
        """Lines of one feed whose file has an accepted header, with landing day and arrival."""
        lines = accepted_lines(self.lines(feed), self.landed_files, feed)
        if feed == "visit" and self.visit_filter is not None:
            lines = lines.where(self.visit_filter)
        return lines

    def without_files(self, files: DataFrame) -> "Feeds":
        """The same feeds as if the files listed by ``file_name`` had never landed."""
        return replace(self, landed_files=self.landed_files.join(files, "file_name", "left_anti"))

    def visits_where(self, condition: Column) -> "Feeds":
        """The same feeds with only the accepted visit lines meeting ``condition``."""
        return replace(self, visit_filter=condition)
