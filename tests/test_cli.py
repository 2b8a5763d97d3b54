import json
import os

import pytest

from daybook.__main__ import find_job, main
from daybook.jobs.consolidation import window_mart_job
from tests.fixtures import EDGE_ROWS
from tests.helpers import raw_df


def test_cli_run_publishes_and_reports(spark, scratch, capsys):
    feed = os.path.join(scratch, "feed")
    raw_df(spark, EDGE_ROWS).write.parquet(feed)
    args = ["run", "--feed", feed, "--detail", os.path.join(scratch, "d"), "--mart", os.path.join(scratch, "m"), "--run-date", "2024-03-10"]
    with pytest.raises(SystemExit):  # invalid rows would have no place
        main(args)
    assert main([*args, "--quarantine", os.path.join(scratch, "q")]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["outcome"] == "published" and out["affected_dates"][0] == "2024-03-01"
    assert out["quarantined"] == 1  # event 10 has no amount


def test_cli_finds_jobs_by_name():
    assert find_job("window_mart") is window_mart_job
