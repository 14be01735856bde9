"""The shared folder when the session names no checkpoint folder."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
from revlens.session import cut_lineage, shared_dir
assert spark.conf.get("spark.checkpoint.dir", None) is None
first = shared_dir(spark)
assert shared_dir(spark) == first
assert cut_lineage(spark.range(5)).count() == 5
print("shared folder:", first)
"""


def test_local_session_without_checkpoint_setting():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="empty-spark-conf-"))
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(root=root)], env=env,
                          capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "shared folder:" in done.stdout
