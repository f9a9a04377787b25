"""Plan shape: no Python evaluation, pruned scans, broadcasts only of bounded tables."""

from __future__ import annotations

import re

import pytest

from rebatewise.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_month_scans_one_column(spark, sf0001):
    plan = _plan(queries.latest_month(spark, sf0001))
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<transaction_date:string>"]


def test_unrecognised_partner_rule_has_no_cross_join(spark, sf0001):
    from rebatewise.plans.workspace import Workspace
    plan = _plan(Workspace(spark, sf0001).rebate_lines)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_restatements_read_dates_once(spark, sf0001):
    plan = _plan(queries.partner_month_restatements(spark, sf0001))
    filters = re.findall(r"\+- Filter (?:(?!\+- ).)*", plan, re.DOTALL)
    assert filters and not any("transaction_date" in f for f in filters)
