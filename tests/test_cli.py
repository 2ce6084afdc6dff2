"""The command-line entry on the smallest tables, in temporary folders."""

import os
import shutil

from fleamart.__main__ import main


def test_cli_counts_rows_of_clean_and_enrich(spark, sf0001, tmp_path, capsys):
    out = str(tmp_path / "enriched")
    assert main(["clean-and-enrich", "--listings", os.path.join(sf0001, "raw_listings.parquet"), "--out", out]) == 0
    counts = dict(part.split("=") for part in capsys.readouterr().out.split())
    assert list(counts) == ["union_rows", "filtered_rows", "deduplicated_rows", "classified_rows"]
    assert int(counts["classified_rows"]) == spark.read.parquet(out).count() > 0


def test_cli_runs_jobs(spark, sf0001, tmp_path, capsys):
    out = tmp_path / "out"
    assert main(["extract-posts", "--tables", sf0001, "--posts", str(out / "posts"), "--rejects", str(out / "rejects")]) == 0
    assert main(["extract-posts", "--tables", sf0001, "--posts", str(out / "posts"), "--rejects", str(out / "rejects"), "--resume"]) == 0
    assert main(["enrich", "--posts", os.path.join(sf0001, "posts.parquet"), "--out", str(out / "enriched")]) == 0
    source = tmp_path / "pages"
    source.mkdir()
    shutil.copy(os.path.join(sf0001, "stored_pages.parquet"), source / "a.parquet")
    assert main(["stream", "hourly", "--source", str(source), "--state", str(out / "hourly")]) == 0
    assert main(["stream", "hourly", "--source", str(source), "--state", str(out / "hourly")]) == 0
    for _ in range(2):
        assert main(["stream", "alerts", "--source", str(source), "--state", str(out / "alerts"), "--lateness", "60 days"]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert printed[1] == "posts=0 rejects=0"
    assert printed[-1] == printed[-2] and printed[-3] == printed[-4]
