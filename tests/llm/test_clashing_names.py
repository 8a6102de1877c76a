"""Extra columns survive every operator unless it states that it replaces them."""

from __future__ import annotations

import pytest

from surveylens.llm import languages, repeated_lines, source_mixing

DDL = "doc_id BIGINT, text STRING, source STRING, lang STRING, `a.b` INT, row INT, added INT, key INT, _source INT, Size INT"


@pytest.fixture(scope="module")
def documents(spark):
    line = "this line stands in every one of the documents here"
    return spark.createDataFrame([(k, f"{line}\nka lo {k}", "s", "aa", 1, 2, 3, 4, 5, 6) for k in range(8)], DDL)


def test_columns_stay(documents):
    results = [
        (languages.identify(documents, languages.train(documents)), set()),
        (repeated_lines.drop_repeated_lines(documents), set()),
        (source_mixing.mix_sources(documents), {"Size"}),
    ]
    for result, replaced in results:
        assert set(documents.columns) - replaced <= set(result.columns)
        for r in result.collect():
            assert (r["a.b"], r["row"], r["added"], r["key"], r["_source"]) == (1, 2, 3, 4, 5)
