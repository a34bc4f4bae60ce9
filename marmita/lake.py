"""Storage paths for the datasets in the data lake."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from marmita.workspace import create_scratch_dir


@dataclass(frozen=True)
class Lake:
    """A root directory on any Hadoop file system, and the catalog database for its warehouse tables."""

    root: str
    database: str = "datalake"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty temporary lake scoped to the Spark application."""
        return cls(create_scratch_dir(spark, "lake"))

    def landing(self, system: str, entity: str) -> str:
        """Return the path to raw JSON batches from a source system."""
        return f"{self.root}/landing/{system}/{entity}"

    def collection(self, name: str) -> str:
        """Return the path to a document collection stored as newline-delimited Extended JSON."""
        return f"{self.root}/collections/{name}"

    def bronze(self, name: str) -> str:
        """Return the path to a Parquet copy of a source."""
        return f"{self.root}/bronze/{name}"

    def silver(self, name: str) -> str:
        """Return the path to a typed, deduplicated table."""
        return f"{self.root}/silver/{name}"

    def gold(self, name: str) -> str:
        """Return the path to an aggregate table for reporting."""
        return f"{self.root}/gold/{name}"

    def quarantine(self, name: str) -> str:
        """Return the path to rejected rows and their rejection reasons."""
        return f"{self.root}/quarantine/{name}"

    def report(self, name: str) -> str:
        """Return the path to a human-readable text report."""
        return f"{self.root}/reports/{name}"

    def model(self, name: str) -> str:
        """Return the path to a trained model."""
        return f"{self.root}/models/{name}"

    def progress(self, name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return f"{self.root}/progress/{name}"

    @property
    def warehouse(self) -> str:
        """The storage directory for catalog tables."""
        return f"{self.root}/warehouse"
