"""Expired people lose their personal data; every other value and figure stays."""

import datetime as dt
import os

import pytest

from petmart.plans import star
from petmart.plans.expiry import expired_members
from petmart.runtime import scratch_path
from petmart.sources.inputs import read_input

UNCHANGED = ["report_product_sales", "report_store_sales", "report_supplier_sales", "report_time_sales", "report_product_quality"]


def test_sales_are_matched_to_customers_once(spark, small, layout, monkeypatch):
    calls, fact = [], star.Star.fact
    monkeypatch.setattr(star.Star, "fact", lambda self, *args, **named: calls.append(args) or fact(self, *args, **named))
    expired_members(star.Star(read_input(spark, small, "raw_sales"), layout))
    assert calls == [(["customers"],)]
