"""Each query against its reference SQL on the small and the odd tables."""

import pytest

from sql_reference import compare
from trama.plans import films_catalogue, films_sql, graph_reports, ingest_jobs
from trama.plans import posts_jobs, posts_reports, posts_sql


def _pairs(sql_module, *modules):
    out = []
    for const in sorted(dir(sql_module)):
        if not const.endswith("_SQL"):
            continue
        name = const[:-4].lower()
        fn = next((getattr(m, name) for m in modules if hasattr(m, name)), None)
        if fn is not None:
            out.append((name, fn, getattr(sql_module, const)))
    return out


POSTS = _pairs(posts_sql, posts_jobs, posts_reports)
GRAPH = _pairs(films_sql, films_catalogue, graph_reports, ingest_jobs)


@pytest.mark.parametrize("name,fn,sql", POSTS, ids=[p[0] for p in POSTS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_post_queries_match_sql(spark, request, which, name, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert compare(fn(spark, data_dir), data_dir, sql) == []


@pytest.mark.parametrize("name,fn,sql", GRAPH, ids=[p[0] for p in GRAPH])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_graph_queries_match_sql(spark, request, which, name, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert compare(fn(spark, data_dir), data_dir, sql) == []


def test_every_post_query_has_sql_coverage():
    assert len(POSTS) >= 35 and len(GRAPH) >= 28
