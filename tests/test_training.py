"""Fitting rounds on the training wells of the sf0.1 tables."""

from __future__ import annotations

import math

import pytest
from liftwise.plans import recommend


def test_no_report_without_a_training_well(spark, sf001, scratch):
    assert recommend.fitted_recommendation_job(spark, sf001, out_dir=scratch).count() == 0
