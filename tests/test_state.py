"""Tables and messages outlive the Spark application that wrote them."""

import os
import subprocess
import sys

JOB = """
import sys
from pyspark.sql import SparkSession
from feedpulse.plans import digests, views
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[2]).config("spark.sql.shuffle.partitions", "4").getOrCreate())
digests.weekly_kpi_report(spark, sys.argv[1]).collect()
from feedpulse.sinks import outbox, storage
import os
path = os.path.join(storage.output_root(spark), "outbox", storage.source_key(sys.argv[1]))
print("MESSAGES", outbox.read(spark, path).count())
"""


def test_a_second_application_posts_no_message_again(sf0001, tmp_path):
    for _ in range(2):
        command = [sys.executable, "-c", JOB, sf0001, str(tmp_path)]
        env = os.environ | {"PYTHONPATH": os.pathsep.join([os.getcwd(), *sys.path])}
        done = subprocess.run(command, capture_output=True, text=True, env=env, timeout=300)
        assert "MESSAGES 1\n" in done.stdout, done.stderr[-2000:]
