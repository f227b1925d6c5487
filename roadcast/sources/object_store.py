"""Reading delivered objects from an S3-compatible store by bucket and object name.

The store's endpoint, keys and TLS setting are parameters, never constants. They
are passed as per-read Hadoop options (``fs.s3a.*``), so two stores with different
credentials can be read in the same session. Without keys, Hadoop's default
credential chain applies. The ``s3a`` scheme needs the ``hadoop-aws`` package
matching Spark's Hadoop on the classpath; the ``file`` scheme reads a local or
mounted folder laid out the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadcast.sources.csv_objects import scan_incidents_files, scan_readings_files


@dataclass(frozen=True)
class ObjectStore:
    bucket: str
    endpoint: str | None = None
    access_key: str | None = None
    secret_key: str | None = None
    tls: bool = True
    scheme: str = "s3a"
    path_style_access: bool = True

    @property
    def root(self) -> str:
        if self.scheme == "file":
            return "file://" + self.bucket.rstrip("/")
        return f"{self.scheme}://{self.bucket.rstrip('/')}"

    def options(self) -> dict[str, str]:
        """Hadoop options for this store; empty for the file scheme."""
        if self.scheme != "s3a":
            return {}
        opts = {
            "fs.s3a.connection.ssl.enabled": str(self.tls).lower(),
            "fs.s3a.path.style.access": str(self.path_style_access).lower(),
            # Hadoop would reuse the connection to another store whose bucket has the same name.
            "fs.s3a.impl.disable.cache": "true",
        }
        if self.endpoint:
            opts["fs.s3a.endpoint"] = self.endpoint
        if self.access_key and self.secret_key:
            opts["fs.s3a.access.key"] = self.access_key
            opts["fs.s3a.secret.key"] = self.secret_key
            opts["fs.s3a.aws.credentials.provider"] = (
                "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider")
        return opts

    def locate(self, object_names: list[str]) -> list[str]:
        """Full paths of objects in this bucket."""
        return [f"{self.root}/{name.lstrip('/')}" for name in object_names]

    def read_readings(self, spark: SparkSession, object_names: list[str]) -> DataFrame:
        """Typed readings from the named readings objects, as the CSV scan types them."""
        return scan_readings_files(spark, self.locate(object_names), self.root, self.options())

    def read_incidents(self, spark: SparkSession, object_names: list[str]) -> DataFrame:
        """Typed incidents from the named incident objects, as the CSV scan types them."""
        return scan_incidents_files(spark, self.locate(object_names), self.root, self.options())
