"""Physical-plan checks: pruning, no row-at-a-time Python, no single-task windows on films."""

from __future__ import annotations

import os
import re

import pytest

from filmlytics.operators.dedup import effective_films
from filmlytics.plans.money import profits
from filmlytics.plans.registry import JOBS
from filmlytics.sources.tables import read_table

WRITING_JOBS = {"dump_films", "export_country_counts_csv", "film_facts", "dedup_stored_films", "stream_film_counts_by_country"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _window_specs(plan: str) -> list[list[str]]:
    """Top-level bracket groups of every Window operator line in a plan."""
    specs = []
    for line in plan.splitlines():
        at = line.find("Window [")
        if at < 0:
            continue
        groups, depth, start = [], 0, None
        for i, ch in enumerate(line[at + len("Window "):]):
            if ch == "[":
                if depth == 0:
                    start = i + 1
                depth += 1
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups.append(line[at + len("Window ") + start: at + len("Window ") + i])
        specs.append(groups)
    return specs


@pytest.mark.parametrize("name", sorted(set(JOBS) - WRITING_JOBS))
def test_no_row_at_a_time_python(spark, data_root, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan


def test_scan_reads_only_needed_leaves(spark, data_root):
    plan = _plan(JOBS["films_by_country"](spark, os.path.join(data_root, "sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<.*?>)(?:,|$|\n)", plan)
    assert schemas, plan
    for s in schemas:
        assert "description" not in s and "persons" not in s and "rating" not in s


def test_filters_reach_the_scan(spark, data_root):
    plan = _plan(JOBS["review_counts"](spark, os.path.join(data_root, "sf0.01")))
    assert "EqualTo(kind,reviews)" in plan


def test_first_wins_runs_before_film_filters(spark, data_root):
    """A film filter must not pass below the first-wins de-duplication.

    Filtering first could let a later copy stand in for a first copy that
    fails the filter; the de-duplication window comes first.
    """
    films, rates = (read_table(spark, os.path.join(data_root, "sf0.01"), t) for t in ("films", "rates"))
    plan = _plan(profits(effective_films(films), rates))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "films" in line]
    assert scan and all("budget.budget" not in line.split("PushedFilters")[1].split("]")[0] for line in scan)


def test_rank_windows_are_partitioned(spark, data_root):
    """Windows over film rows are keyed; only the per-partition offset table is unkeyed."""
    plan = _plan(JOBS["critics_vs_audience_points"](spark, os.path.join(data_root, "sf0.01")))
    specs = _window_specs(plan)
    assert specs
    for groups in specs:
        if len(groups) < 3:
            assert "_size" in groups[0], groups


def test_age_limit_counts_scan_films_once(spark, data_root):
    plan = _plan(JOBS["films_by_age_limit"](spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize(
    "name", ["films_by_country", "films_by_genre", "film_profit", "critics_vs_audience", "imdb_vs_site_rating_points"]
)
def test_unkeyed_windows_only_over_partition_sizes(spark, data_root, name):
    """The only windows without a partition key run over the per-partition size table."""
    plan = _plan(JOBS[name](spark, os.path.join(data_root, "sf0.01")))
    unkeyed = [groups for groups in _window_specs(plan) if len(groups) < 3]
    assert unkeyed, "the ranking's offset window should be present"
    for groups in unkeyed:
        assert "_size" in groups[0], groups


@pytest.mark.parametrize("name", ["critics_vs_audience_points", "imdb_vs_site_rating_points", "films_by_country"])
def test_rankings_share_their_range_shuffle_without_checkpoints(spark, data_root, name):
    df = JOBS[name](spark, os.path.join(data_root, "sf0.01"))
    df.collect()
    plan = _plan(df)
    assert "ExistingRDD" not in plan
    assert "ReusedExchange" in plan


@pytest.mark.parametrize("name", ["critics_vs_audience", "imdb_vs_site_rating"])
def test_mean_ranks_come_from_value_counts(spark, data_root, name):
    """Films are joined by id only; what is joined by value, or stored on the way, are counts of values."""
    plan = _plan(JOBS[name](spark, os.path.join(data_root, "sf0.01")))
    stored = [line for line in plan.splitlines() if "ExistingRDD" in line]
    assert stored and not any("_id" in line for line in stored)


def test_genre_correlation_sorts_no_films_globally(spark, data_root):
    plan = _plan(JOBS["genre_rating_correlation"](spark, os.path.join(data_root, "sf0.01")))
    assert "rangepartitioning" not in plan and "Join" not in plan


def test_dump_validation_aggregates_no_text(spark, data_root):
    plan = _plan(JOBS["validate_dump_files"](spark, os.path.join(data_root, "sf0.01")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_ingestion_reads_the_log_once_for_listings_and_once_for_details(spark, data_root):
    plan = _plan(JOBS["ingest_films"](spark, os.path.join(data_root, "sf0.01")))
    assert sum("FileScan parquet" in line and "body" in line for line in plan.splitlines()) == 2
