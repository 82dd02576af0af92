"""The warehouse: a root folder containing the tables, exports and streaming checkpoints of all jobs."""

import re
from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinledger.sources.storage import Folder, escape_folder_name, get_checkpoint_folder
from kinledger.sources.tables import Table


class Warehouse:
    """Tables named ``layer.table`` under a root folder.

    Jobs with the same root share tables and resume their streams from existing checkpoints. If no root is given,
    a new one is created under the cluster's checkpoint folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            Folder(spark, str(root))
            if root
            else get_checkpoint_folder(spark) / f"warehouse_{uuid4().hex[:12]}"
        )

    def folder(self, name: str) -> Folder:
        """Return the folder for ``layer.table``."""
        layer, table = name.split(".", 1)
        return self.root / layer / escape_folder_name(table)

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        """Return the table named ``layer.table``."""
        return Table(self.folder(name), schema)

    def new_export(self, name: str) -> Folder:
        """Return an unused, numbered output folder for the next run of the named export."""
        export_root = self.folder(f"exports.{name}")
        return export_root / export_root.next_number()

    def catalog_name(self, name: str) -> str:
        """Return the SQL catalog name for ``layer.table``, e.g. ``crm_layer.table`` for a warehouse at ``/data/crm``."""
        prefix = re.sub(r"[^a-z0-9]", "_", self.root.name.lower())
        return f"{prefix}_{name}"

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view in its layer's catalog database, and return it as a DataFrame."""
        database, view = self.catalog_name(name).split(".")
        location = (self.root / name.split(".")[0]).absolute_path
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{location}}",
            location=location,
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{view}` AS {query}")
        return self.spark.table(f"`{database}`.`{view}`")

    def publish_table(
        self, name: str, df: DataFrame, test: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Overwrite a table if ``test`` passes, point its catalog view at the new version, and return the written rows."""
        table = self.table(name)
        written_df = table.replace(df, test=test)
        self.publish_view(name, build_select_query(table.current_folders()))
        return written_df


def build_select_query(folders: Iterable[Folder], columns: str = "*") -> str:
    """Build a SQL query that unions all rows from the given Parquet files or folders."""
    paths = (folder.absolute_path.replace("`", "``") for folder in folders)
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.`{path}`" for path in paths
    )
