"""Distinct titles in ranges of years and ratings, against plain counting."""

from __future__ import annotations

import random

from reelhouse.plans import jobs


def test_requests_do_not_meet_titles(spark, small_dir):
    plan = jobs.request_genre_success(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Join [year#" not in plan


def test_option_sets_do_not_meet_titles(spark, small_dir):
    plan = jobs.request_genre_success_by_option_set(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Join [year#" not in plan
