"""The command-line entry runs a job end to end in the current session."""

import os

from clicklab.__main__ import main
from tests.compare import data_dir


def test_configs_and_prepare_commands(spark, scratch):
    folder = data_dir("sf0.001")
    out = os.path.join(scratch, "configs")
    main(["configs", "--configs", os.path.join(folder, "experiment_configs.parquet"), "--out", out])
    positions = spark.read.parquet(os.path.join(out, "positions"))
    status = spark.read.parquet(os.path.join(out, "status"))
    assert positions.count() == status.where("status = 'ok'").count() > 0
    prepared = os.path.join(scratch, "prepared")
    main(["prepare", "--reports", os.path.join(folder, "report_lines.parquet"), "--out", prepared])
    assert spark.read.text(os.path.join(prepared, "files")).count() > 0
