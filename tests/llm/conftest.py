"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest

from pairsignal.operators.joins import BROADCAST_LIMIT_SETTING


@pytest.fixture(params=["broadcast", "shuffled"])
def join_method(request, settings):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        settings(
            {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
        )


@pytest.fixture(scope="session")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
