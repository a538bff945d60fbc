"""Task failures: the build recovers through Spark's retries and writes the same tables.

Runs in its own Spark process (local mode with task retries allowed). The
failure is made up for the test: the first attempt of some input tasks raises.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap

from .conftest import AS_OF, data_dir

SCRIPT = textwrap.dedent("""
    import json, sys, tempfile
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F
    from paylake.plans.warehouse import Warehouse, build_warehouse
    from paylake.sources.raw import read_raw
    from paylake.sources.schemas import CDC_TABLES

    location, as_of, scratch = sys.argv[1], sys.argv[2], sys.argv[3]
    spark = (SparkSession.builder.master("local[4,4]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")

    @F.udf("string")
    def flaky(value):
        ctx = TaskContext.get()
        if ctx.attemptNumber() == 0 and ctx.partitionId() == 0:
            open(f"{scratch}/failed-{ctx.stageId()}-{ctx.partitionId()}", "w").close()
            raise RuntimeError("made-up task failure for the test")
        return value

    def build(frames, target):
        wh = Warehouse.from_frames(spark, frames, as_of=as_of)
        return {r["model"]: r["row_count"] for r in build_warehouse(wh, target).collect()}

    clean = {e: read_raw(spark, location, e) for e in CDC_TABLES}
    failing = dict(clean)
    for e in ("customers", "transactions", "fees"):
        key = clean[e].columns[0]
        failing[e] = clean[e].repartition(4).withColumn(key, flaky(F.col(key)))
    print(json.dumps({"clean": build(clean, scratch + "/clean"), "failing": build(failing, scratch + "/failing")}))
""")


def test_build_survives_task_failures(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    out = subprocess.run([sys.executable, "-c", SCRIPT, data_dir("sf0.001"), AS_OF, str(tmp_path)],
                         capture_output=True, text=True, env=env, timeout=600, check=True)
    result = json.loads(out.stdout.strip().splitlines()[-1])
    assert any(name.startswith("failed-") for name in os.listdir(tmp_path)), "no task failed"
    assert result["failing"] == result["clean"]
    assert result["clean"]["stg_transactions"] > 0 and result["clean"]["kpi_summary"] == 1
