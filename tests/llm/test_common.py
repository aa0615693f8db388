from __future__ import annotations

from bazaarlens.llm.common import CompactFilter


def test_filter_passes_all_keys_and_few_others(spark):
    names = [f"name {k}".encode() for k in range(3000)]
    held = spark.createDataFrame([(n,) for n in names[:1000]], "name binary")
    found = CompactFilter(held, "name").passes(names)
    assert found[:1000].all() and found[1000:].mean() < 0.1
    assert CompactFilter(held, "name", largest=8).passes(names)[:1000].all()
    assert not CompactFilter(held.limit(0), "name").passes(names).any()
