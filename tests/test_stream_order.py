"""Files that a stream reads in another order than they were received."""

from __future__ import annotations

import datetime as dt

import pytest
from starworks.streaming.weekly_incidents import counted_weeks


def test_a_week_counts_the_last_version_received_before_it_closed():
    first = ["a.csv", 1, "2025-04-14", True, "Minor", 0]
    corrected = ["b.csv", 1, "2025-04-14", True, "Major", 1]
    undated = ["c.csv", 1, None, False, "Major", 1]
    assert counted_weeks({"2025-03-17": first, "2025-03-24": corrected}) == {("2025-04-14", "Major", 1)}
    assert counted_weeks({"2025-03-17": first, "2025-04-21": undated}) == {("2025-04-14", "Minor", 0)}
    assert counted_weeks({"2025-03-17": first, "2025-04-14": undated}) == set()
    assert counted_weeks({"2025-03-17": corrected, "2025-03-24": first}) == {("2025-04-14", "Major", 1)}
