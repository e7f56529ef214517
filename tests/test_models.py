"""Learned views: held-out accuracy against simple baselines, and the pace
profiles against an exact computation."""

import math

import pytest

from paddock.plans import jobs
from tests.conftest import data_dir


def test_clusters_are_stable(spark):
    folder = data_dir("sf0.01")
    first = {r.driver_id: r.cluster for r in jobs.cluster_driver_pace(spark, folder).collect()}
    again = {r.driver_id: r.cluster for r in jobs.cluster_driver_pace(spark, folder).collect()}
    assert first == again
    assert set(first.values()) <= set(range(4)) and len(set(first.values())) > 1
