"""The command-line runner."""

from tripyard.__main__ import available_jobs, main


def test_jobs_are_discovered():
    jobs = available_jobs()
    assert {"monthly_zone_revenue", "distance_bands", "stream_route_sessions", "build_trip_marts"} <= set(jobs)
    assert "run_stream" not in jobs


def test_runs_a_job_to_parquet(spark, small_dir, scratch):
    out = f"{scratch}/bands"
    assert main(["distance_bands", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 5
