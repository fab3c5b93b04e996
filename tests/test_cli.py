import os

from kelpie.__main__ import JOBS, main


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "page_view_report" in out and len(out.splitlines()) == len(JOBS)


def test_run_with_output(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "pv")
    assert main(["run", "page_view_report", "--data", sf_small, "--output", out]) == 0
    assert spark.read.text(out).count() > 0


def test_stream_word_counts(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    spark.createDataFrame([("a b a",)], "value string").write.parquet(src)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    assert main(["stream", "word-counts", "--source", src, "--output", out, "--checkpoint", cp, "--mode", "complete"]) == 0
    from kelpie.streaming.counts import final_running_counts

    assert {r.word: r.cnt for r in final_running_counts(spark, out).collect()} == {"a": 2, "b": 1}


def test_stream_visitor_estimates(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    # Made-up log lines.
    spark.createDataFrame([(f"10.0.0.{i} /shop/a 200",) for i in range(50)], "value string").write.parquet(src)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    assert main(["stream", "visitor-estimates", "--source", src, "--output", out, "--checkpoint", cp]) == 0
    from kelpie.streaming.counts import current_visitor_estimates

    assert {r.app: r.iv_est for r in current_visitor_estimates(spark, out).collect()} == {"shop": 50}


def test_run_prints_side_counts(spark, sf_small, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "pv2")
    assert main(["run", "page_view_report", "--data", sf_small, "--output", out]) == 0
    printed = capsys.readouterr().out
    assert "page_views: lines=" in printed and "malformed=" in printed
    assert main(["run", "parse_records", "--data", sf_small, "--show", "3"]) == 0
    assert "rejected:" in capsys.readouterr().out
