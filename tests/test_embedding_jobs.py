"""Neighbour affinities and the layout: sums, symmetry, perplexity, KL falls."""

import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from orrery.plans import vectors as J
from orrery.sources.tables import read_table
from tests.support import data_root


def test_reusable_embedding_places_every_row(spark):
    d = os.path.join(data_root(), "sf0.01")
    out = J.reusable_embedding_job(spark, d, n_iter=30)
    assert out.count() == read_table(spark, d, "digit_vectors").count()
