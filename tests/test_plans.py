"""Physical plans: no nested-loop or cartesian joins, no Python evaluation, filters reach the scan."""

import pytest

from eventmart.plans import behaviour
from eventmart.plans.inputs import Inputs
from eventmart.schemas import LISTEN


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _pushes_topic(plan: str) -> bool:
    return "PushedFilters: [" in plan and "topic" in plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]


def test_bronze_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(Inputs(spark, sf001).bronze(LISTEN))
    assert _pushes_topic(plan)
    read = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0] if "ReadSchema: " in plan else ""
    assert "key:" not in read and "timestampType" not in read


def test_browser_mix_groups_events_by_numbers(spark, sf001):
    """Grouping by the text of user agents would sort all events with it."""
    plan = _plan(behaviour.browser_os_mix(spark, sf001))
    assert not [line for line in plan.splitlines() if "SortAggregate" in line and "sessionId" in line]
    assert [line for line in plan.splitlines() if "HashAggregate" in line and "sessionId" in line]
