"""The command-line runner lists and runs jobs."""

import tempfile

from climaflow.__main__ import jobs, main
from tests.conftest import data_dir


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(jobs())
    assert {"ingest_weather_log", "daily_averages_refresh", "stream_ingest", "latest_weather"} <= set(listed)


def test_runs_a_job_into_a_folder(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/latest"
    assert main(["latest_weather", data_dir("sf0.001"), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == written.select("city").distinct().count() > 0


def test_python_workers_need_not_import_the_package():
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = (
        "import sys; sys.path.insert(0, %r)\n"
        "from climaflow.session import build_session\n"
        "from climaflow.plans.quality import city_spelling_variants\n"
        "spark = build_session('workers', master='local[2]')\n"
        "print(city_spelling_variants(spark, %r).count())\n"
    ) % (repo, data_dir("sf0.001"))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tempfile.mkdtemp(prefix="elsewhere-"), env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
