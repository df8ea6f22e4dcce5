"""Store merges and the post graph, on the small tables and rows built here."""

from trama.functions import rdf_terms as T
from trama.plans.ingest_jobs import graph_merge_store


def test_merge_store_rerun_changes_nothing(spark, small_dir, scratch):
    first = sorted(graph_merge_store(spark, small_dir, f"{scratch}/store").collect())
    second = sorted(graph_merge_store(spark, small_dir, f"{scratch}/store").collect())
    assert first == second
    assert all(r.o_lang == r.o_lang.lower() for r in first)
    assert len(first) == len(set(first))
