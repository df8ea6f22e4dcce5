"""Histories, sessions, retention, catalogue checks and files, on the stored tables and on rows made up here."""

import os

import pytest
from pyspark.sql import functions as F

from trama.functions import rdf_terms as T
from trama.plans import graph_files, graph_reports, posts_reports, posts_timelines
from trama.plans.films_catalogue import graph
from trama.sources.rdf_text import parse_ntriples
from test_posts_rules import raw


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_newest_versions_are_the_clean_table(spark, request, which):
    data_dir = request.getfixturevalue(which)
    history = posts_timelines.posts_history(spark, data_dir)
    assert rows(history.filter("hasta is null").drop("desde", "hasta")) == rows(posts_reports.posts_clean(spark, data_dir))


def test_versions_of_odd_deliveries(spark, tmp_path):
    """Deliveries made up here: a value lost and regained, a post without any optional value, copies within a file."""
    empty = dict(tweet_id="t2", **dict.fromkeys(["texto", "fecha_publicacion", "respuestas", "idioma", "pais", "dispositivo", "sentimiento", "es_retweet", "num_hashtags"]))
    deliveries = [dict(archivo="a", pais="CO"), dict(archivo="a", pais="CO"), dict(archivo="b", pais=" co"), dict(archivo="c", pais=None),
                  dict(archivo="d", pais=None), dict(archivo="e", pais="CO"), dict(archivo="a", **empty), dict(archivo="b", **empty)]
    raw(spark, deliveries).write.parquet(str(tmp_path / "posts_raw.parquet"))
    found = posts_timelines.posts_history(spark, str(tmp_path)).select("tweet_id", "pais", "desde", "hasta").collect()
    assert sorted(found, key=lambda r: r[::2]) == [("t1", "CO", "a", "c"), ("t1", None, "c", "e"), ("t1", "CO", "e", None), ("t2", None, "a", None)]


def test_history_shuffles_each_value_once(spark, small_dir, capsys):
    posts_timelines.posts_history(spark, small_dir).explain()
    plan = capsys.readouterr().out
    shuffled = plan[plan.index("Exchange hashpartitioning(tweet_id"):]
    assert "struct(" not in shuffled


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_sessions_and_authors_add_up(spark, request, which):
    data_dir = request.getfixturevalue(which)
    by_country = posts_timelines.posts_user_sessions_by_country(spark, data_dir).agg(F.sum("sesiones")).first()[0]
    assert by_country == posts_reports.posts_user_sessions(spark, data_dir).count()
    joined = posts_timelines.posts_author_retention(spark, data_dir).filter("meses_despues = 0").agg(F.sum("autores")).first()[0]
    assert joined == posts_reports.posts_clean(spark, data_dir).filter("fecha_ts is not null").select("usuario_id").distinct().count()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_clusters_of_one_shared_film_are_the_components(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert rows(graph_reports.films_costar_components_weighted(spark, data_dir, k=1)) == \
        rows(graph_reports.films_costar_components(spark, data_dir))


def test_a_restored_backup_is_the_graph(spark, odd_dir):
    def plain(df):
        return rows(df.select(*(F.when(~F.col(c).startswith("_:"), F.col(c)).alias(c) for c in ("s", "o")), "p", "o_kind", "o_type", "o_lang"))

    assert plain(graph_files.graph_backup_restore(spark, odd_dir)) == plain(graph(spark, odd_dir))


def test_catalogue_problems(spark, scratch):
    e = "http://e/"
    lines = [f"<{e}1> <{T.RDF_TYPE}> <{T.CINE}Pelicula> .", f"<{e}g> <{T.RDF_TYPE}> <{T.CINE}Genero> .",
             f'<{e}1> <{T.DC}title> "a" .', f'<{e}1> <{T.DC}title> "b" .', f"<{e}1> <{T.CINE}genero> <{e}g> .",
             f"<{e}1> <{T.CINE}clasificacion> <{e}g> .", f'<{e}1> <{T.CINE}director> "x" .',
             f'<{e}1> <{T.CINE}duracionMinutos> "1h"^^<{T.XSD_INTEGER}> .', f'<{e}2> <{T.DC}title> "no film" .']
    parse_ntriples(spark.createDataFrame([("f", k, x) for k, x in enumerate(lines)], "archivo string, linea long, contenido string"))[0] \
        .write.parquet(f"{scratch}/triples.parquet")
    got = {(r.pelicula, r.propiedad.split("#")[-1].split("/")[-1], r.problema)
           for r in graph_reports.films_catalogue_check(spark, scratch).collect()}
    assert got == {(f"{e}1", p, w) for p, w in [
        ("title", "repetida"), ("clasificacion", "invalida"), ("director", "invalida"), ("duracionMinutos", "invalida"),
        ("distribuidora", "falta"), ("fechaEstreno", "falta"), ("disponible3D", "falta"), ("enCartelera", "falta")]}


def test_folders_of_files(spark, scratch):
    os.makedirs(f"{scratch}/in/deep")
    head = "tweet_id,usuario_id,texto,fecha_publicacion,likes,retweets,respuestas,idioma,pais,dispositivo,sentimiento,es_retweet,num_hashtags,longitud_texto"
    texts = {"a.csv": f'{head}\n"t1",u1," x, ""y"" ",2024-01-01 00:00:00,1,1,1,es,CO,Web,neutro,True,0,5\n\nt2,bad\n',
             "deep/b.csv": f"{head}\nt1,u1,#z\\n\r,2024-01-01 00:00:00,2,1,1,es,CO,Web,neutro,True,0,5\n",
             "a.nt": '_:b <http://e/p> "1" .\nbroken\n', "deep/b.nt": '_:b <http://e/p> "1" .\n',
             "a.rdf": f'<r:RDF xmlns:r="{T.RDF}" xmlns:e="http://e/">\n<e:A r:about="http://e/1"/></r:RDF>', "b.rdf": "<broken"}
    for name, text in texts.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    (post,) = graph_files.load_post_files(spark, f"{scratch}/in", f"{scratch}/posts").collect()
    assert (post.tweet_id, post.texto, post.likes) == ("t1", "#z\\n\r", 2)
    assert [r.contenido for r in spark.read.parquet(f"{scratch}/posts/quarantine").collect()] == ["t2,bad"]
    triples = graph_files.load_graph_files(spark, f"{scratch}/in", f"{scratch}/graph").collect()
    assert sorted(r.o for r in triples) == ["1", "1", "http://e/A"]
    assert spark.read.parquet(f"{scratch}/graph/quarantine").count() == 2
    for load in (graph_files.load_post_files, graph_files.load_graph_files):
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            load(spark, f"{scratch}/missing")


def test_trending_hashtags(spark, tmp_path):
    """Uses of two tags by day and author, made up: a busy author counts once a day."""
    uses = [("#a", 1, "u1"), ("#a", 1, "u1"), ("#a", 1, "u2"), ("#b", 1, "u1"), ("#a", 3, "u1"), ("#A", 9, "u3"), ("#b", 9, "u4")]
    rows = [dict(tweet_id=f"t{k}", usuario_id=u, texto=f"x {tag} y", fecha_publicacion=f"2024-01-{day:02} 10:00:00") for k, (tag, day, u) in enumerate(uses)]
    raw(spark, rows).write.parquet(str(tmp_path / "posts_raw.parquet"))
    found = [(r.dia.day, *r[1:]) for r in posts_timelines.posts_hashtag_trends(spark, str(tmp_path)).collect()]
    assert sorted(found) == [(1, 1, "#a", 2, 0, 14), (1, 2, "#b", 1, 0, 7), (3, 1, "#a", 1, 2, 5), (9, 1, "#b", 1, 0, 7), (9, 2, "#a", 1, 1, 6)]


def test_trends_shuffle_only_columns_that_decide_them(spark, small_dir, capsys):
    posts_timelines.posts_hashtag_trends(spark, small_dir).explain()
    plan = capsys.readouterr().out
    shuffled = plan[plan.index("Exchange hashpartitioning(tweet_id"):].split("Filter")[0]
    assert "fecha_publicacion" in shuffled and "likes" not in shuffled and "sentimiento" not in shuffled
