"""Physical plans: shuffles, pruning and JVM-side evaluation."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from paddock.operators.merge import upsert_rows
from paddock.plans import accounting, approx, laps, presentation, quality, racecraft
from paddock.plans.processed import CLEANERS
from paddock.plans.state import DropHistory
from paddock.plans.warehouse import Warehouse
from paddock.sources.raw import read_drop
from paddock.sources.tables import overwrite_partitions, read_table, touched_partitions


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def exchanges(df) -> int:
    return plan_text(df).count("Exchange hashpartitioning")


def test_results_cleaning_collapses_copies_then_clusters_once(spark, small):
    # map-side distinct, then one clustering by race for both dedupe windows
    # and the latest-drop choice
    text = plan_text(DropHistory(spark, small).results)
    assert text.count("Exchange hashpartitioning") == 2
    assert "partial_" in text or "HashAggregate" in text


def test_lap_cleaning_limits_groups_before_the_shuffle(spark, small):
    text = plan_text(DropHistory(spark, small).current("lap_times"))
    assert text.count("Exchange hashpartitioning") == 1
    below = text.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in below


def test_lap_analytics_reuse_the_race_clustering(spark, small):
    # One shuffle brings the laps of a race together; the choice of the current
    # row and all windows and aggregates share it.
    assert exchanges(laps.gap_to_leader_by_lap(spark, small)) == 1
    assert exchanges(laps.fastest_laps(spark, small)) == 1
    assert exchanges(laps.lap_time_consistency(spark, small)) == 1


def test_laps_and_pit_stops_share_one_shuffle(spark, small):
    assert exchanges(laps.race_stints(spark, small)) == 1
    assert exchanges(racecraft.pit_exit_traffic(spark, small)) == 1


def test_quantiles_and_lap_checks_shuffle_the_laps_once(spark, small):
    for query in (approx.approx_lap_time_quantiles, quality.lap_results_consistency):
        text = plan_text(query(spark, small))
        assert "partial_collect_set" in text and "WindowGroupLimit" not in text.split("partial_collect_set")[-1]


def test_accounting_shuffles_the_laps_once(spark, small):
    # The cleaning works on rows that already lie together by race, not on the files.
    text = plan_text(accounting.delivery_accounting(spark, small))
    for scan in text.split("raw_lap_times.parquet")[:-1]:
        assert "WindowGroupLimit" not in scan.rsplit("Exchange", 1)[-1]


def test_reports_stay_in_the_jvm(spark, small):
    for df in (presentation.driver_standings_table(spark, small),
               presentation.race_results_table(spark, small),
               laps.gap_to_leader_by_lap(spark, small)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_raw_scans_read_only_needed_columns(spark, small):
    # The results dedupe breaks ties on the whole delivered row, so the results
    # scan keeps those columns; columns no rule uses never leave the files.
    text = plan_text(presentation.driver_standings_table(spark, small))
    assert "statusId" not in text and "url" not in text
    scans = [line for line in text.split("\n") if "FileScan" in line and "raw_constructors" in line]
    assert scans and "[file_date#" in scans[0] and "nationality" not in scans[0]


def test_upsert_reads_only_touched_partitions(spark, small, scratch):
    wh = Warehouse(scratch)
    first = CLEANERS["lap_times"](read_drop(spark, small, "lap_times", "2021-03-21"), "t", None, 10)
    overwrite_partitions(first, wh.path("lap_times"), "race_bucket")
    src = CLEANERS["lap_times"](read_drop(spark, small, "lap_times", "2021-03-28"), "t", None, 10)
    target = read_table(spark, wh.path("lap_times"), src.schema)
    merged = upsert_rows(touched_partitions(target, src, "race_bucket"), src, ["driver_id", "race_id", "lap"])
    merged.collect()
    assert "dynamicpruning" in plan_text(merged)
    raw_scan = plan_text(src)
    assert "EqualTo(file_date,2021-03-28)" in raw_scan
