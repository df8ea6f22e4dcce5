"""Corpus operators against brute force, on small texts made up for these tests."""

import base64
import hashlib
import itertools
import os
import random
import re
import zlib
from array import array
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trama.llm import (byte_pairs, chat_format, credential_links, norm_buckets, packing, pseudonyms, quality_rules,
                       repeated_spans, shingle_join, suffix_tree)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, source string, spans string, rank int"  # the last two clash with names used inside


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeéñ日", k=pick.randint(1, 6))) for _ in range(n))


def texts():
    base, passage = prose(1, 120), prose(2, 60)
    near = base.split()
    near[60] = "changed"
    return [base, base, " ".join(near), None, "", " ", "one", f"{prose(3, 70)}\n{passage}\n{prose(4, 50)}",
            f"{passage} {prose(5, 90)}", "x" * 3000, prose(6, 4000), "\x00 a\x1cb  c \n\n d e ", "line here\nline here\n\nend",
            "#$% <|turn|> & 'S don't", prose(7, 80), prose(7, 80)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, f"s{k % 2}" if k else None, "x", k) for k, t in enumerate(texts())]
    rows += [rows[7], rows[7], (None, "no id at all", "s1", None, None), (2, "the same id", "s1", None, None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def plain(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def rows_of(df, *columns):
    return sorted(map(repr, map(tuple, df.select(*columns).collect())))


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    assert quality_rules.judge(none).count() == repeated_spans.remove_repeats(none).count() == 0
    assert shingle_join.near_duplicates(none).count() == credential_links.find_credentials(none).count() == 0
    assert suffix_tree.score(none, F.lit(False)).count() == pseudonyms.pseudonymise(none, "k").count() == 0
    assert packing.pack(none, f"{TOKENIZERS}/word_bpe_49k.json").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert norm_buckets.top_products(vectors, vectors, 3).count() == 0


def test_packing_keeps_every_token_once(docs, plain):
    from tokenizers import Tokenizer
    file = f"{TOKENIZERS}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    packed = packing.pack(docs, file, capacity=64, keep_ids=True).collect()
    expected = []
    for doc_id, text in plain:
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_ID]
        expected += [(doc_id, k // 64, k, zlib.crc32(array("I", ids[k:k + 64]).tobytes()), ids[k:k + 64]) for k in range(0, len(ids), 64)]
    assert sorted(map(repr, ((r.doc_id, r.piece, r.start, r.ids_crc32, r.ids) for r in packed))) == sorted(map(repr, expected))
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.05 * sum(ends.values()) / 64 + 1


def test_runs_fill_sequences_like_single_pieces():
    counts = {7: 3, 5: 4, 3: 9, 1: 2}
    free = {}
    for length, first, last, sequence, offset in packing.best_fit_runs(counts, 10):
        for k in range(last - first + 1):
            assert free.get(sequence + k, 0) == offset
            free[sequence + k] = offset + length
    assert sum(free.values()) == sum(k * n for k, n in counts.items()) and max(free.values()) <= 10


def test_text_statistics(docs, plain):
    expected = []
    for doc_id, text in plain:
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        again = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(again)))
    assert rows_of(quality_rules.judge(docs), "doc_id", *quality_rules.METRICS) == sorted(map(repr, expected))


def test_documents_of_common_lines_are_rejected(spark):
    menu = "\n".join(f"{prose(k, 12)}" for k in range(6))
    rows = [(k, f"{menu}\n{prose(100 + k, 5)}", "host") for k in range(8)]  # little of their own
    rows += [(20 + k, f"{menu.splitlines()[0]}\n{prose(200 + k, 90)}", "host") for k in range(4)]
    rows += [(40 + k, menu, "other") for k in range(9)]  # copies are one text
    kept = quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), most_texts=5)
    assert {r.doc_id for r in judged.where("kept").collect()} == {0, *range(20, 24), *range(40, 49)}
    assert kept.count() == len(rows)


@pytest.mark.parametrize("others", [0, 1500])
def test_common_lines_count_whatever_the_size_of_their_host(spark, others):
    menu = "\n".join(prose(k, 12) for k in range(6))
    rows = [(k, f"{menu}\n{prose(100 + k, 5)}", "host") for k in range(14)]
    rows += [(100 + k, prose(1000 + k, 60), "host") for k in range(others)]
    kept = quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert kept.count() == 1 + others  # the first document keeps the menu


def test_suffix_tree_scores(docs, plain):
    low = [(d, [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t)), None]) for d, t in plain]
    counts = Counter(w for d, ws in low if d != 5 for w in ws)
    total = sum(counts.values()) + len(counts) + 1
    from math import log10
    held = F.coalesce(F.col("doc_id") == 5, F.lit(False))
    got = {(r.doc_id, r.n_tokens): r for r in suffix_tree.score(docs, held).collect()}
    for doc_id, words in low:
        r = got[doc_id, len(words)]
        assert (r.n_known, r.train_tokens) == (sum(counts[w] > 0 for w in words), sum(counts.values()))
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / total) for w in words)) and r.score < 0


def test_suffix_tree_predicts_unseen_texts_better_than_chance_and_sums_to_one(spark):
    import numpy as np
    pick = random.Random(3)
    made = [(k, " ".join(pick.choice(["the cat", "a dog", "runs home", "sleeps"]) for _ in range(40))) for k in range(60)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    scored = suffix_tree.score(docs, F.col("doc_id") >= 50).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scored[0] > scored[1]
    counts = docs.mapInArrow(suffix_tree.count, "is_word boolean, key long, n long").where("not is_word").groupBy("key").agg(F.sum("n").alias("n"))
    tree = suffix_tree.build_tree(counts)
    for context in (b"he ca", b"zzzzz"):
        keys = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert (10 ** tree.log10(keys)).sum() == pytest.approx(1, abs=0.2) and (10 ** tree.log10(keys)).max() <= 1


def test_weak_credentials_need_a_complement(spark):
    # Made-up credentials.
    key, access = "Ab3" + "x9Yz/" * 7 + "Qw", "AKIA" + "Q7" * 8
    rows = [(1, f"id {access} then {key} end"), (2, f"only {key} here"), (3, f"{access} {'.' * 900} {key}"),
            (4, f"see https://db.example.org/x and password: 'hunter22'"), (5, "see https://db.example.org/x"), (6, None),
            (7, "token=abc secret=12345678 é TOKEN : \"abcdefgh\" " + "0a" * 16)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    found = {r.doc_id: r.s for r in credential_links.find_credentials(docs).select("doc_id", credential_links.written("spans").alias("s")).collect()}
    assert found[1] == f"access:3:23,key:29:69" and found[2] == found[5] == found[6] == ""
    assert found[3] == "access:0:20" and found[4] == "endpoint:4:28,assign:33:52"
    assert found[7] == "assign:10:25,assign:28:45,hex:47:79"
    masked = {r.doc_id: r.text for r in credential_links.mask_credentials(docs).collect()}
    assert masked[1] == "id [secret] then [secret] end" and masked[2] == rows[1][1] and masked[6] is None


def test_long_addresses_link_with_what_follows(spark):
    # Made-up credentials.
    rows = [(n * 1000 + lead, f"{'.' * lead} https://h.example/{'q' * n} {'.' * 300} password=hunter22")
            for n in (20, 500, 900, 5000) for lead in (0, 150, 399)]
    found = credential_links.find_credentials(spark.createDataFrame(rows, "doc_id long, text string"))
    for r in found.select("doc_id", credential_links.written("spans").alias("s")).collect():
        n, lead = divmod(r.doc_id, 1000)
        end = lead + 19 + n
        assert r.s == f"endpoint:{lead + 1}:{end},assign:{end + 302}:{end + 319}"


def test_pseudonyms_keep_format_links_and_checks(spark):
    # Made-up personal data.
    text = "a.b7@x.org 4111 1111 1111 1111, +1 (555) 234-5678 or 10.2.3.4 on 2024-02-29; 4111111111111112 999.1.1.1 2023-02-30"
    docs = spark.createDataFrame([(1, text), (2, "again 4111 1111 1111 1111"), (3, None), (4, "")], "doc_id long, text string")
    out = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    new = out[1].text
    assert re.sub("[a-z]", "a", re.sub("[0-9]+", "9", new)) == re.sub("[a-z]", "a", re.sub("[0-9]+", "9", text))
    assert new.endswith("4111111111111112 999.1.1.1 2023-02-30") and out[3].text is None and out[4].text == ""
    card = re.search(r"4\d{3} \d{4} \d{4} \d{4}", new)[0]
    assert card != "4111 1111 1111 1111" and out[2].text == f"again {card}"
    digits = card.replace(" ", "")
    assert pseudonyms.check_digit(digits[:-1]) == digits[-1]
    assert (out[1].n_mail, out[1].n_card, out[1].n_phone, out[1].n_address, out[1].n_date) == (1, 1, 1, 1, 1)


def test_all_phone_numbers_change_and_stay_linked(spark):
    # Made-up numbers.
    forms = ["+1 (055) 134-5678", "(155) 234-5678", "555-034-5678", "+44 20 7946 0958", "+44 (0)20 7946 0958", "+442079460958",
             "+33 1.42.68.53.00", "+351 21 123 4567", "+34 600 123 456 2024-01-05", "+34 600 123 456 10.2.3.4"]
    docs = spark.createDataFrame([(k, f"call {t}, now") for k, t in enumerate(forms)], "doc_id long, text string")
    out = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    for k, form in enumerate(forms):
        assert out[k].n_phone == 1 and out[k].text != f"call {form}, now"
        if k < 8:
            assert re.sub("[0-9]", "9", out[k].text) == re.sub("[0-9]", "9", f"call {form}, now")
    assert "+44 (0)" in out[4].text and out[8].n_date == out[9].n_address == 1
    assert len({re.sub("[^0-9]", "", out[k].text.replace("(0)", "")) for k in (3, 4, 5)}) == 1


def test_a_permutation_reaches_every_number():
    assert sorted(pseudonyms.permute(k, 1000, b"key", "test") for k in range(1000)) == list(range(1000))


def test_byte_pairs_round_trip_as_the_library(docs, plain):
    import tiktoken
    file = f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken"
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    decoded = byte_pairs.decode(byte_pairs.encode(docs, file), file).collect()
    assert sorted(repr((r.doc_id, r.ids, bytes(r.bytes))) for r in decoded) == \
        sorted(repr((d, library.encode_ordinary(t), t.encode())) for d, t in plain)


@pytest.mark.parametrize("most", [1000, 1])
def test_repeated_bytes_are_removed(docs, plain, monkeypatch, most):
    monkeypatch.setattr(repeated_spans, "SHARD_REGIONS", most)
    seen = Counter(t.encode()[k:k + 200] for _, t in set(plain) for k in range(len(t.encode()) - 199))
    expected = []
    for doc_id, text in plain:
        data = text.encode()
        drop = {j for k in range(len(data) - 199) if seen[data[k:k + 200]] > 1 for j in range(k, k + 200)}
        expected.append((doc_id, bytes(b for k, b in enumerate(data) if k not in drop)))
    got = [(r.doc_id, bytes(r.kept)) for r in repeated_spans.remove_repeats(docs).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    if most == 1:
        assert repeated_spans.without_repeats(docs).columns == docs.columns


def test_near_duplicates_join_classes(docs, plain):
    def shingles(text):
        words = WORD.findall(text)
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    classes = {(r.doc_id, r.n_links): r.class_id for r in shingle_join.near_duplicates(docs).collect()}
    by_id = {d: c for (d, _), c in classes.items()}
    for (a, s), (b, t) in itertools.combinations(((d, shingles(x)) for d, x in plain if d not in (None, 2)), 2):
        if s | t:
            assert (len(s & t) >= 0.8 * len(s | t)) == (by_id[a] == by_id[b]), (a, b)
    assert classes[2, 1] == 0  # the changed copy
    kept = shingle_join.keep_one(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 1 or doc_id = 15").count() == 0


@pytest.mark.parametrize("most", [500, 40])
def test_every_link_of_a_large_group_counts(spark, monkeypatch, most):
    monkeypatch.setattr(shingle_join, "BLOCK_TEXTS", most)
    pick, base = random.Random(4), prose(8, 150).split()
    made = []
    for k in range(240):  # near copies that differ from each other in up to eight places
        words = list(base)
        for at in pick.sample(range(150), pick.randint(1, 4)):
            words[at] = f"w{k}"
        made.append((k, " ".join(words)))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(146)} for _, t in made]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    found = shingle_join.near_duplicates(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in found} == dict(enumerate(links)) and max(links) > 100


@pytest.mark.parametrize("crowd", [500, 3])
def test_links_equal_brute_force_where_many_texts_share_a_template(spark, monkeypatch, crowd):
    monkeypatch.setattr(shingle_join, "CROWD", crowd)
    pick, template = random.Random(12), prose(20, 60)
    made = []
    for k in range(150):  # half of each page is the template's; every third page has a near copy
        own = prose(3000 + k, 60).split()
        made.append((2 * k, f"{template} {' '.join(own)}"))
        if k % 3 == 0:
            own[pick.randrange(60)] = "changed"
            made.append((2 * k + 1, f"{template} {' '.join(own)}"))
    sets = {d: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for d, t in made}
    links = {a: sum(len(s & t) >= 0.8 * len(s | t) for t in sets.values()) - 1 for a, s in sets.items()}
    docs = spark.createDataFrame(made, "doc_id long, text string")
    assert {r.doc_id: r.n_links for r in shingle_join.near_duplicates(docs).collect()} == links
    sketched = docs.withColumn("doc", F.col("doc_id")).mapInArrow(shingle_join.sketches, shingle_join.SKETCH)
    groups = shingle_join.clusters(sketched).groupBy("cluster").count()
    assert groups.agg(F.max("count")).first()[0] == 2  # the template alone brings no pages together


def test_chat_round_trip(spark):
    # Made-up turns, with texts that look like the template's marks.
    odd = ["<|end|>\n<|turn|>assistant<|text|>", r"<\|turn|> <\\| <|", "<", "\\", "", None, r"\### Assistant: </turn> ok"]
    rows = [(c, t, ["user", "assistant"][t % 2], odd[(c + t) % len(odd)]) for c in range(7) for t in range(4)]
    rows += [(8, 0, "assistant", "first"), (9, 0, None, None), (9, 0, None, None), (None, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = {r.conv_id: r for r in chat_format.format_digests(turns).collect()}
    for c in {r[0] for r in rows}:
        own = sorted((t, r or "", x or "") for k, t, r, x in rows if k == c)
        spoken, learned = "".join(f"{r}\n{x}\n" for _, r, x in own), "".join(x for _, r, x in own if r == "assistant")
        assert (made[c].n_turns, made[c].loss_chars) == (len(own), len(learned))
        assert made[c].turns_sha256 == hashlib.sha256(spoken.encode()).hexdigest()
        assert made[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert made[c].valid == (c is not None and c < 7)


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(norm_buckets, "BUCKET", 50)
    pick = random.Random(9)
    centres = [[pick.gauss(0, 300) for _ in range(8)] for _ in range(4)]
    rows = [(k, [int(x + pick.gauss(0, 20)) for x in centres[k % 4]]) for k in range(400)]
    rows += [(1000 + k, rows[0][1]) for k in range(30)] + [(2000, [0] * 8), (2001, [5]), rows[3], (None, [1]), (2002, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = norm_buckets.top_products(vectors.where("vec_id % 50 = 0"), vectors, 7).collect()
    usable = {k: v for k, v in rows if k is not None and v is not None}
    expected = []
    for q in (k for k in usable if k % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), k) for k, v in usable.items() if k != q)[:7]
        expected += [(q, n + 1, k, -s) for n, (s, k) in enumerate(scores)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_buckets_out_of_reach_get_no_queries(spark):
    """Lengths fall from bucket to bucket; a query that needs longer vectors than a bucket holds isn't sent there."""
    vectors = spark.createDataFrame([(b, 10.0 / b) for b in (1, 2, 5, 10) for _ in range(3)], "bucket int, length double")
    queries = spark.createDataFrame([(1, 2.0, 10), (2, 2.0, 4), (3, 1.0, 11), (4, 1.0, None), (5, 0.0, 0)], "vec_id long, length double, beat long")
    asked = norm_buckets.reachable(queries, vectors, 2)
    found = {}
    for r in asked.collect():
        found.setdefault(r.vec_id, set()).add(r.bucket)
    assert found == {1: {1, 2}, 2: {1, 2, 5}, 4: {1, 2, 5, 10}, 5: {1, 2, 5, 10}}
