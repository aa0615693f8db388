"""The text jobs over a whole folder, against plain versions of their rules."""

from __future__ import annotations

from collections import Counter

import pytest
from test_search import plain_ranking
from test_similar_documents import plain_result

from bazaarlens.llm import jobs


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/documents.parquet")
    return [tuple(r) for r in table.select("doc_id", "text", "lang", "source").collect()]


def test_similar_documents(spark, odd_dir, rows):
    assert Counter(map(tuple, jobs.similar_documents(spark, odd_dir).collect())) == plain_result(rows, 2, 80)


def test_benchmark_search(spark, odd_dir, rows):
    items = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").collect()]
    assert Counter(map(tuple, jobs.benchmark_search(spark, odd_dir).collect())) == plain_ranking(rows, items, 20)
