"""Fixtures for edge-case and empty corpora, and for disabling adaptive query execution (AQE)."""

from __future__ import annotations

import pytest

from tests.helpers import LARGE_SCALE_CONF
from tests.llm.corpora import make_edge_case_rows, write_corpus
from whalewatch.storage import settings


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 0),
        (3, 0, 1),
        (3, 1, 0),
        (7, 0, 0),
        (8, None, None),
    ]
    labels += [(12, 1, 0), (13, 1, 0), (-5, 0, 0), (None, 1, 1), (999, 0, 1)]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), make_edge_case_rows(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["tiny", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_adaptive_execution(spark):
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        yield
