"""Tests that the CLI runs a job and writes its output."""

from ridemeter.llm.__main__ import main
from ridemeter.llm.jobs import read_table


def test_format_chats_writes_three_segments_per_turn(spark, sample_dir, tmp_path):
    main(["format-chats", "--tables", sample_dir, "--output", f"{tmp_path}/segments"])
    turn_count = read_table(spark, sample_dir, "conversations").count()
    assert spark.read.parquet(f"{tmp_path}/segments").count() == 3 * turn_count
