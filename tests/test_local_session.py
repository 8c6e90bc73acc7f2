"""A local session needs no settings of its own."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
from seiscat.plans.loads import Deployment, daily_load
from seiscat.session import build_session, new_work_dir
from tests.test_loads_from_web import made_up_page

spark = build_session("local[2]", shuffle_partitions=2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
row = (1, None, "https://bulletins.example/", 200, made_up_page(9, "Jun").decode(), None)
pages = spark.createDataFrame([row], "fetch_id long, page_seq long, url string, status int, html string, error string")
loaded = daily_load(Deployment(spark, new_work_dir(spark, "first")), pages.selectExpr("*", "timestamp'2024-06-09 20:00:00' as fetched_at"))
print("events:", loaded.count())
"""


def test_a_daily_load_runs_with_an_empty_spark_configuration(tmp_path):
    settings = {name: value for name, value in os.environ.items() if not name.startswith(("SPARK_", "PYSPARK_"))}
    repo = str(Path(__file__).resolve().parent.parent)
    path = os.pathsep.join([repo, os.environ.get("PYTHONPATH", "")])
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=settings | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": path}, capture_output=True, text=True, timeout=300)
    assert "events: 1" in done.stdout, done.stderr[-2000:]
