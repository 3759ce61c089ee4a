"""A session on a plain Spark installation, in a process of its own."""

import os
import subprocess
import sys

SCRIPT = """
import sys
from shoplens.session import build_session
from shoplens.plans import analytics
spark = build_session("local[2]", extra={"spark.sql.shuffle.partitions": "7"})
assert analytics.category_price_stats(spark, sys.argv[1]).count() == 10
assert spark.conf.get("spark.sql.shuffle.partitions") == "7"
assert build_session("local[2]").conf.get("spark.sql.shuffle.partitions") == "7"
print("fine")
"""


def test_session_needs_no_configuration(root, tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": repo + os.pathsep + os.environ.get("PYTHONPATH", "")}
    done = subprocess.run([sys.executable, "-c", SCRIPT, root], env=env, capture_output=True, text=True, timeout=300)
    assert done.stdout.strip().endswith("fine"), done.stderr[-2000:]
