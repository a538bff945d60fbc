"""The corpus operators on small made-up rows, compared with plain-Python statements of their rules."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paylake.llm import blocks, decontamination, fixity, hashed_linear, mixing, near_duplicates, quality_rules, repeated_passages
from paylake.llm import transcripts, url_filter, weak_labels

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _block string, bucket string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Made-up documents: copies, edits, shared passages, NULLs, empty and long texts, repeated rows and ids."""
    base, passage = prose(1, 120), prose(2, 30)
    edited = base.replace(base.split()[60], "changed", 1)
    texts = [(1, base), (2, edited), (3, base.upper()), (4, f"{prose(3, 50)} {passage} {prose(4, 50)}"),
             (5, f"{prose(5, 40)} {passage}"), (6, None), (7, ""), (8, " \n\t"), (9, "two words"), (10, "TWO words"),
             (11, prose(6, 20_000)), (12, "é" * 80), (13, "é" * 90), (1, base), (1, prose(7, 30)), (None, base), (None, None),
             (14, "line one\nline one\n\nline one"), (15, "a b c d e f g h " * 6)]
    return [(i, t, None, f"s{k % 3}" if k % 4 else None, None, "x", "y") for k, (i, t) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_text_statistics_equal_a_plain_count(docs):
    got = quality_rules.quality_verdicts(docs, None).collect()
    want = []
    for doc_id, text, *_ in odd_rows():
        words, lines, seen = WORD.findall(text or ""), 0, set()
        for line in (text or "").split("\n"):
            if WORD.search(line):
                lines += line in seen
                seen.add(line)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(words) < 999 else set()
        want.append((doc_id, len(words), sum(map(len, words)), lines, len(covered)))
    assert sorted(map(str, want)) == sorted(
        str((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words)) for r in got)


def test_classifiers_tell_shouting_from_prose(spark):
    # Made-up labelled texts: every third one is shouted.
    rows = [(i, prose(i, 60) if i % 3 else " ".join(w.upper() + "!!" for w in prose(i, 60).split()), int(i % 3 > 0))
            for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_rules.train_quality_model(table.where("doc_id < 200").drop("quality"), table.drop("text"))
    for verdicts in (quality_rules.quality_verdicts(table, model), weak_labels.classify(table)):
        right = verdicts.join(table, "doc_id").where("doc_id >= 200 AND kept = (quality = 1)").count()
        assert right >= 95


def test_training_takes_little_more_memory_than_the_features():
    rng = np.random.default_rng(1)
    numbers = [rng.integers(0, 2 * hashed_linear.WIDTH, 2_000).astype(np.int32) for _ in range(1_000)]
    shares = [np.full(2_000, 1 / 2_000, np.float32)] * len(numbers)
    tracemalloc.start()
    hashed_linear.fit(numbers, shares, np.arange(len(numbers)) % 2.0, steps=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * sum(x.nbytes for x in numbers)


def test_a_repeated_id_trains_once(spark):
    rows = spark.createDataFrame([(i, prose(i, 20), float(i % 2)) for i in range(20)], "doc_id long, text string, target double")
    repeated = rows.unionByName(rows.where("doc_id = 3").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(50)))).drop("n"))
    once, often = (hashed_linear.fit_documents(table, 100) for table in (rows, repeated))
    assert (once.weights == often.weights).all() and once.constant == often.constant


def test_toxic_texts_are_rejected_however_good_their_prose(spark):
    # Made-up labelled texts: every fourth one holds a single insult, in any case and with punctuation.
    rows = []
    for i in range(400):
        words = prose(i, 150).split()
        if i % 4 == 0:
            words[i % 150] = ("wretch,", "Wretches", "ÂNE!", "âne")[i // 4 % 4]
        rows.append((i, " ".join(words), 1, int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    model = quality_rules.train_quality_model(table.where("doc_id < 300").select("doc_id", "text"), table.drop("text"))
    kept = {r.doc_id for r in quality_rules.keep_good(table.where("doc_id >= 300"), model).collect()}
    assert kept == {i for i in range(300, 400) if i % 4}


def test_near_duplicates_equal_comparing_all_pairs(docs):
    rows = [(i if i is not None else 10**9, t) for i, t, *_ in odd_rows()]
    sets = []
    for _, text in rows:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(len(rows)):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    want = sorted((rows[a][0], len(sets[a]), min(rows[b][0] for b in range(len(rows)) if group[b] == group[a]))
                  for a in range(len(rows)))
    got = near_duplicates.near_duplicate_groups(docs).fillna(10**9, ["doc_id", "component_id"]).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_different_strings_around_one_anchor_stay(spark):
    # Made-up strings of 50 bytes that share their anchor, and 31 bits of a hash of all their bytes.
    texts = ["lnpwwgwhmkrezsd ktyxojgkicolbvpmowxxwqxviequlveizo", "vdqfosqiblhcbzqnetyxojgkicolbvpmocqmumxtcayidwvkkp"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [bytes(r["_kept"]).decode() for r in repeated_passages.find_repeats(docs).orderBy("doc_id").collect()] == texts


def test_cut_texts_are_what_stays_and_need_one_python_worker_per_task(docs, capsys):
    want = [(r.doc_id, bytes(r["_kept"]).decode("utf-8", "ignore") if r["_removed"] else r.text)
            for r in repeated_passages.find_repeats(docs.select("doc_id", "text")).collect()]
    cut = repeated_passages.remove_repeats(docs)
    assert cut.schema == docs.schema
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.text)) for r in cut.collect())
    cut.explain()
    plan = capsys.readouterr().out
    assert "FlatMapCoGroupsInArrow" in plan and "MapInArrow" not in plan


@pytest.mark.parametrize("block_bytes", [200, 2 << 20])
def test_repeated_bytes_equal_a_plain_search(docs, monkeypatch, block_bytes):
    monkeypatch.setattr(blocks, "SMALLEST_BLOCK", block_bytes)
    texts = [(i if i is not None else 10**9, (t or "").encode()) for i, t, *_ in odd_rows()]
    first: dict[bytes, int] = {}
    for doc_id, text in texts:
        for k in range(len(text) - 49):
            first[text[k : k + 50]] = min(doc_id, first.get(text[k : k + 50], doc_id))
    want = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < doc_id:
                gone[k : k + 50] = b"\1" * 50
        want.append((doc_id, bytes(c for c, g in zip(text, gone) if not g), len(re.findall(b"\1+", bytes(gone)))))
    got = repeated_passages.find_repeats(docs.select("doc_id", "text")).fillna(10**9, ["doc_id"]).collect()
    assert sorted((r.doc_id, bytes(r["_kept"]), len(r["_removed"])) for r in got) == sorted(want)


def test_edited_benchmark_items_are_found_and_clean_texts_left(spark):
    item = prose(50, 40)
    words = item.split()
    words[10], words[25] = "other", "another"  # an edited copy, made up for the test
    rows = [(1, f"{prose(51, 80)} {item}"), (2, f"{prose(52, 80)} {' '.join(words).upper()}, {prose(53, 9)}"),
            (3, prose(54, 300)), (4, None), (5, " ".join(item.split()[:8]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "x"), (None, "")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_items(docs, items).collect()) == [(1, 7), (2, 7)]
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {3, 4, 5}


def test_benchmark_items_are_found_in_capitals_of_any_script(spark):
    item = "été déjà ñandú größe über cœur élan señor привет мир"
    docs = spark.createDataFrame([(1, f"{prose(55, 30)} {item.upper()}"), (2, prose(56, 30))], "doc_id long, text string")
    items = spark.createDataFrame([(7, item.replace("größe", "grün"))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_items(docs, items).collect()] == [(1, 7)]


def test_every_copy_with_a_sufficient_score_is_found(spark):
    # Edited copies, made up for the test: every third word changed, a word added after each one, the rest left out.
    words = prose(57, 15).split()
    copies = [[w if k % 3 != 1 else f"x{k}" for k, w in enumerate(words)], [x for k, w in enumerate(words) for x in (w, f"y{k}")],
              words[:8]]
    docs = spark.createDataFrame([(k, f"{prose(58 + k, 40)} {' '.join(c)} {prose(68 + k, 40)}") for k, c in enumerate(copies)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.find_items(docs, items).collect()) == [0, 1, 2]


def test_targets_stop_at_three_times_the_source():
    assert mixing.targets([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    assert mixing.targets([10, 500], [5, 2]) == [30.0, 480.0]
    assert mixing.targets([], []) == []


def test_mix_takes_whole_copies_and_agrees_with_itself(docs):
    plan = mixing.mixing_plan(docs.select("doc_id", "text", "source")).select("doc_id", "_size", "_copies", "text").collect()
    assert all(0 <= r["_copies"] <= 3 for r in plan)
    assert sorted(map(str, plan)) == sorted(map(str, mixing.mixing_plan(docs.repartition(5)).select(
        "doc_id", "_size", "_copies", "text").collect()))
    assert mixing.mix_sources(docs).count() == sum(r["_copies"] for r in plan)


def test_rules_fit_hosts_and_subdomains(spark):
    urls = ["http://a.net/x", "HTTP://WWW.Example.NET/en/1?q", "x.net/", None, "https://example.com/de/", "http://b.org/fr/9#t",
            "http://notnet/x", "http://c.net"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got[0] == ("a.net", "/x", "net/", "block")
    assert got[1] == ("www.example.net", "/en/1", "example.net/en/", "allow")
    assert got[2][:3] == ("", "", None) and got[3][:3] == ("", "", None)
    assert got[4][2:] == ("example.com/de/", "block") and got[5][2:] == ("org/fr/", "allow")
    assert got[6][2] is None and got[7][:3] == ("c.net", "", None)


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    link = '<a class="x" href="http://{}/">more</a>'.format
    pages = spark.createDataFrame([(1, "http://farm.com/", link("bad.net")), (2, "http://fine.com/", link("good.org"))],
                                  "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()} == {1: "block", 2: "allow"}


def test_distrust_reaches_hosts_at_any_distance(spark):
    hosts = [f"h{k}.com" for k in range(25)] + ["bad.net"]
    pages = spark.createDataFrame([(k, f"http://{a}/", f'<a href="http://{b}/">more</a>') for k, (a, b) in
                                   enumerate(zip(hosts, hosts[1:]))], "page_id long, url string, html string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert {r.verdict for r in got.values()} == {"block"}
    assert got[0].distrust == pytest.approx(0.85**25)


def test_distrust_is_shared_among_the_hosts_that_link(spark):
    # One of three links to the blocked host comes from a, two come from b, which links elsewhere too.
    links = spark.createDataFrame([("a", "bad", 1), ("b", "bad", 2), ("b", "c", 6)], "source string, target string, n long")
    seeds = spark.createDataFrame([("distrust", "bad"), ("trust", "b")], "kind string, host string")
    got = {(r.kind, r.host): r.score for r in url_filter.spread(links, seeds).collect()}
    assert got["distrust", "a"] == pytest.approx(0.85 / 3) and got["distrust", "b"] == pytest.approx(0.85 * 2 / 3)
    assert got["trust", "c"] == pytest.approx(0.15 * 0.85 * 6 / 8)


def test_transcripts_come_back_as_turns(spark):
    # Made-up chat turns.
    known = spark.createDataFrame([("User: Hi?\nstill me\nAssistant: Hello", [2, 3, 4]), (None, None)],
                                  "transcript string, states array<int>")
    model = transcripts.fit_speaker_model(known)
    assert transcripts.parse("Human: What?\nmore\nBot: That.", model) == [
        {"role": "user", "text": "What?\nmore"}, {"role": "assistant", "text": "That."}]
    assert [r.chat for r in transcripts.parse_transcripts(known.limit(0), model).collect()] == []
    assert transcripts.parse(None, model) == transcripts.parse(" \n", model) == []


def test_audit_names_every_damaged_record(spark):
    # Made-up archive records; the replica's damage is planted.
    rows = [("f1", k * 400_000, f"record {k}".encode()) for k in range(60)] + [("f2", 0, None)]
    original = spark.createDataFrame(rows, "file string, offset long, record binary")
    damaged = [r for r in rows if r[1] != 800_000] + [("f3", 0, b"new")]
    damaged[30] = (*damaged[30][:2], b"rotten")
    found = fixity.damaged_records(original, spark.createDataFrame(damaged, original.schema)).collect()
    assert sorted((r.file, r.offset, r.problem) for r in found) == [
        ("f1", 800_000, "missing"), ("f1", damaged[30][1], "changed"), ("f3", 0, "added")]
    assert fixity.damaged_records(original.limit(0), original.limit(0)).count() == 0


def test_stages_keep_the_columns_and_take_empty_tables(spark, docs, empty, tmp_path):
    spark.createDataFrame([(1, 1, 0), (14, 0, 0), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(2, 30)), (2, None)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    for table in (docs, empty):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, table, str(tmp_path))
            assert out.columns == docs.columns
            assert out.where(F.lit(True)).count() <= 3 * table.count()


def test_columns_named_like_results_give_way(spark):
    rows = spark.createDataFrame([(1, "a b", "s", "old", "user: hi")], "doc_id long, text string, source string, _target string, transcript string")
    assert [r._target for r in mixing.mixing_plan(rows.withColumn("_name", F.lit("x"))).collect()] == [2.0]
    model = transcripts.fit_speaker_model(rows.select("transcript", F.lit(None).cast("array<int>").alias("states")).limit(0))
    clashing = rows.withColumns({"chat": F.lit(1), "turns": F.lit(2)})
    assert len(transcripts.parse_transcripts(clashing, model).first().turns) == 1


def test_judging_in_parts_changes_nothing(docs, monkeypatch):
    before = sorted(map(tuple, quality_rules.quality_verdicts(docs, None).collect()), key=str)
    monkeypatch.setattr(quality_rules, "PART_BYTES", 100)
    assert sorted(map(tuple, quality_rules.quality_verdicts(docs, None).collect()), key=str) == before
