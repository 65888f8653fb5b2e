import os
import subprocess
import sys
from pathlib import Path

import crmlens

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])  # the driver finds the package, the workers don't
from pyspark.sql import SparkSession
from crmlens.functions import xlsx
from crmlens.sources.workbooks import sheet_rows
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
book = xlsx.encode_workbook({"Sales Members": (["Id"], [["U1"]])})
for _ in range(2):
    rows = sheet_rows(spark.createDataFrame([("a", book)], "file_name string, content binary")).collect()
assert [r.Id for r in rows] == ["U1"]
"""


def test_tasks_run_without_an_installed_package(scratch):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, str(Path(crmlens.__file__).parents[1])], cwd=scratch, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
