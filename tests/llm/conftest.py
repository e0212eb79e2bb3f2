"""Vocabularies and other shared fixtures for the corpus tests."""

import pytest

from plimsoll import workspace
from plimsoll.llm import queries
from plimsoll.llm.vocabulary import Vocabulary
from tests.support.frames import get_query_plan


@pytest.fixture(scope="session")
def word_vocabulary(spark):
    return Vocabulary(spark, queries.COUNTING_VOCABULARY, by_word=True)


@pytest.fixture(scope="session")
def byte_vocabulary(spark):
    return Vocabulary(spark, queries.PACKING_VOCABULARY, by_word=True)


@pytest.fixture(scope="session")
def rank_vocabulary(spark):
    return Vocabulary(spark, queries.SCANNING_VOCABULARY)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the initial, estimate-based query plan of each DataFrame materialized during a test."""
    plans, original_stored = [], workspace._stored

    def capture_plan(rows, path):
        plans.append(get_query_plan(rows))
        return original_stored(rows, path)

    monkeypatch.setattr(workspace, "_stored", capture_plan)
    return plans
