"""Tests for ALS matrix factorisation."""

import numpy as np
import pyarrow as pa
import pytest
from shelfrank.model import ALSParams
from shelfrank.operators.preparation import rated_triples
from shelfrank.sources.tables import DataFolder


@pytest.fixture(scope="module")
def triples(spark, odd_dir):
    return rated_triples(DataFolder(spark, odd_dir).read("interactions"))


@pytest.mark.parametrize("values", [{"reg": 0}, {"alpha": -1}, {"rank": 0}])
def test_rejects_invalid_hyperparameters(values):
    with pytest.raises(ValueError):
        ALSParams(**values)
