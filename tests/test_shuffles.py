"""What is shuffled, and how long its files stay (all rows are made up for the tests)."""

import re
import time
from pathlib import Path
from fibrelift.session import shuffle_files_removed
from fibrelift.sources.inventory import Inventory
from fibrelift.sources.schemas import schema_of


def shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {f.name for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*.data")}


def test_shuffle_files_go_when_an_action_ends(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, earlier = spark.conf.get(setting), shuffle_files(spark)
    with shuffle_files_removed(spark):
        assert spark.range(1000).repartition(3, "id").count() == 1000
        for _ in range(50):
            left = shuffle_files(spark) - earlier
            if not left:
                break
            time.sleep(0.1)
        assert not left
    assert spark.conf.get(setting) == before


def inventory(spark, **tables):
    def table(name):
        names = schema_of(name).fieldNames()
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in tables.get(name, [])], schema_of(name))
    return Inventory(spark, table)
