"""Deploy all environments from a separate Spark application: `python -m tests.deploy_elsewhere SCHEMA_FOLDER DATA_DIR`."""

import sys

from coppice.functions.sql_text import literal
from coppice.jobs.deployment import deploy
from coppice.session import build_session
from coppice.sources.registry import Registry
from coppice.sources.tables import read_environments
from coppice.sources.warehouse import Warehouse

if __name__ == "__main__":
    schema_folder, data_dir = sys.argv[1:]
    spark = build_session(
        "local[1]",
        {"spark.sql.shuffle.partitions": "1", "spark.sql.warehouse.dir": schema_folder},
    )
    spark.sql(f"CREATE SCHEMA shared LOCATION {literal(schema_folder)}")
    deploy(
        Warehouse(spark, "shared"),
        Registry.read(spark, data_dir),
        read_environments(spark, data_dir).values(),
    )
