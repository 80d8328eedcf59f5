"""Odd documents that every corpus operator must take: nulls, empty and repeated texts, columns with taken names."""

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    words = " ".join(f"word{i}" for i in range(80))
    rows = [(1, words), (2, words), (2, words), (3, None), (4, ""), (5, " \n\t "), (None, "a b c"), (6, words + " and more"),
            (7, "x" * 5000), (8, "🎉 é ß  two  spaces\n\n")]
    return spark.createDataFrame([(*r, "kept", 7, 8) for r in rows], "doc_id bigint, text string, source string, n_words int, spans int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
