"""Shared corpus fixtures for the training-data operator tests."""

from __future__ import annotations

import pytest

from tests.llm.texts import make_edge_case_documents, prose, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    labels = [
        *((doc_id, doc_id % 2, 0) for doc_id in range(48)),
        (1, 0, 0),
        (2, None, None),
        (None, 1, 1),
        (999, 1, 0),
    ]
    passage = " ".join(prose(4).split()[10:30])
    benchmark = [(1, passage), (1, passage), (None, prose(900, 20)), (2, None), (3, "")]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=make_edge_case_documents(),
        labels=labels,
        benchmark=benchmark,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))
