"""The text operators on small rows against brute force, with nulls, repeats, ties and empty tables."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmart.llm import packing, personal_data, quality, token_counts, url_filter
from feedmart.llm.chat_format import TREES_PER_FILE, conversation_trees, escape, read_conversations, stored_trees, unescape
from feedmart.llm.decontamination import benchmark_leaks
from feedmart.llm.line_dedup import dedup_lines
from feedmart.llm.token_files import read_token_files, with_starts, write_token_files
from feedmart.llm.token_ids import PartEncoder

DOC = "doc_id long, text string, source string, quality string, n_tokens string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTE_BPE, WORD_BPE = (os.path.join(TOKENIZERS, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def passage(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    texts = [None, "", " \n ", "one", passage(1, 300), passage(1, 300), passage(1, 299) + " end", passage(2, 40) + "\n" + passage(3, 12), passage(3, 12) + "\nshort\nshort"]
    rows = [(i, t, None, "x", "y") for i, t in enumerate(texts)] + [(3, "one", None, "x", "y"), (None, passage(3, 12), None, None, None)]
    return spark.createDataFrame(rows, DOC)


def test_repeats_match_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        word = [rng.choice("abc") for _ in range(rng.randint(0, 25))]
        found = quality.measure(pa.array([" ".join(word), "a b a b"]), quality.Limits())
        common = lambda i, j: next((k for k in range(len(word)) if j + k >= len(word) or word[i + k] != word[j + k]), 0)
        longest = [max((common(min(i, j), max(i, j)) for j in range(len(word)) if j != i), default=0) for i in range(len(word))]
        inside = {i + k for i, n in enumerate(longest) if n >= 5 for k in range(n)}
        assert found["longest_repeat"].tolist() == [max(longest, default=0), 2]
        assert found["n_repeat_words"][0] == len(inside)


def test_quality_of_odd_rows(spark, odd):
    judged = quality.with_quality(odd)
    kept = {r["doc_id"] for r in judged.where("quality.kept").collect()}
    assert kept == {4, 5, 6, 7, 8, None} and judged.count() == odd.count()
    assert quality.keep_good(odd).columns == odd.columns and quality.with_quality(odd.limit(0)).count() == 0


def test_long_repeats_are_rejected_in_otherwise_clean_texts(spark):
    pasted = lambda n, times: " ".join([passage(20, 3000 - 2 * n * times)] + 2 * [passage(30 + i, n) + f" {i}" for i in range(times)])
    texts = [pasted(280, 1), pasted(180, 1), pasted(25, 10), pasted(40, 1)]
    judged = quality.with_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["quality"]["base_failed"] for r in judged] == [False] * 4
    assert [r["quality"]["kept"] for r in judged] == [False, False, False, True]


def test_lines_stay_in_the_smallest_document(odd):
    rows = {r["doc_id"]: r for r in dedup_lines(odd).collect()}
    assert rows[8]["text"] == "short\nshort" and rows[8]["n_dropped"] == 1 and rows[8]["n_lines"] == 3
    assert rows[7]["n_dropped"] == 0 and rows[None]["text"] == "" and rows[5]["text"] == "" and rows[4]["n_dropped"] == 0
    assert rows[0]["text"] is None and rows[0]["n_lines"] == 1 and dedup_lines(odd.limit(0)).count() == 0


def test_edited_benchmark_items_are_found(spark, odd):
    item = passage(9, 40).split()
    edited = item[:9] + ["new"] + item[10:20] + item[21:30] + ["more"] + item[30:]
    docs = odd.select("doc_id", "text").unionByName(
        spark.createDataFrame([(100, passage(4, 50) + " " + " ".join(edited) + " " + passage(5, 50))], "doc_id long, text string")
    )
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "a b"), (4, passage(77, 30))], "item_id long, text string")
    leaks = benchmark_leaks(docs, items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in leaks] == [(100, 1)] and 0.8 < leaks[0]["score"] < 1
    assert benchmark_leaks(docs, items.limit(0)).count() == 0 and benchmark_leaks(docs.limit(0), items).count() == 0


def test_benchmark_items_with_an_edit_every_few_words_are_found(spark):
    rng = random.Random(8)
    items, docs = [], []
    for k, (n, every) in enumerate([(40, 7), (40, 6), (25, 7), (15, 5)]):
        item = passage(200 + k, n).split()
        for first in range(every):
            edited = [f"edit{i}" if i % every == first else w for i, w in enumerate(item)]
            docs.append((k * 10 + first, " ".join([passage(rng.random(), 30), *edited, passage(rng.random(), 30)])))
        items.append((k, " ".join(item)))
    leaks = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in leaks.collect()) == [(d, d // 10) for d, _ in docs]


def test_part_encoder_equals_the_library():
    rng = random.Random(1)
    texts = ["".join(rng.choice([" ", "\n", "a", "Bc", ".", ",", "\t", " ", "'s", "7", "é", "\n\n"]) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    for path, spaces in ((BYTE_BPE, True), (WORD_BPE, False)):
        encoder = PartEncoder(path, spaces)
        ids, sizes = encoder.encode(pa.array(texts))
        for got, text in zip(np.split(ids, np.cumsum(sizes)[:-1]), texts):
            assert got.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_chunked_counts_equal_whole_counts():
    counter = token_counts.ChunkedCounter(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), chunk=300, overlap=8)
    texts = ["", passage(5, 400), "é" * 2000, "ab " * 900, " " * 1500 + "x", passage(6, 90).replace(" ", "") * 3, "日本語 text\n" * 200]
    assert counter.count(texts) == [len(x) for x in counter.model.encode(texts)]


def test_token_files_round_trip(spark, odd, tmp_path):
    path = str(tmp_path / "ids")
    write_token_files(odd, path, BYTE_BPE)
    stored = with_starts(read_token_files(spark, path)).orderBy("start").collect()
    texts = {r["text"] or "" for r in odd.collect()}
    decode = PartEncoder(BYTE_BPE, True).tokenizer.decode
    assert {decode(r["tokens"][:-1]) for r in stored} == texts and all(r["tokens"][-1] == 0 for r in stored)
    assert [r["doc_id"] for r in stored] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8]
    assert [r["start"] for r in stored] == [sum(r["n_tokens"] for r in stored[:i]) for i in range(len(stored))]


def test_packing_places_every_token_once(spark, odd):
    pieces = packing.token_pieces(odd, WORD_BPE, capacity=256, keep_ids=True)
    packed = packing.pack(pieces, capacity=256, block=4)
    rows, sequences = packed.collect(), {r["sequence_id"]: r["tokens"] for r in packing.sequences(packed).collect()}
    assert len(rows) == pieces.count() and max(map(len, sequences.values())) <= 256
    for r in rows:
        assert sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == r["tokens"]
    assert sum(map(len, sequences.values())) == sum(r["length"] for r in rows)
    assert packing.pack(pieces.limit(0)).count() == 0


def test_evolution_keeps_all_items():
    rng = random.Random(5)
    sizes = [rng.randint(200, 700) for _ in range(120)]
    groups = packing.evolve(sizes, [], 1000, seed=1, generations=20)
    assert sorted(i for g in groups for i in g) == list(range(120)) and all(sum(sizes[i] for i in g) <= 1000 for g in groups)
    assert len(groups) <= len(packing.best_fit(sizes, list(range(120)), [], 1000))


def test_personal_data_and_revealing_words(spark):
    # Addresses and numbers made up for this test.
    lines = ["Marvolina writes from m@a.example.org today", "ask Marvolina at m@a.example.org now", "4111 1111 1111 1111 and 10.0.0.300 or +49 (30) 123-4567", None, ""]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(docs).collect()}
    assert clean[2] == "[card] and 10.0.0.300 or [phone]" and clean[3] is None and clean[4] == ""
    assert "[email]" in clean[0] and "Marvolina" not in clean[0] + clean[1]


def test_names_far_from_the_address_are_removed_everywhere(spark):
    # Letters, names and addresses made up for this test.
    letter = lambda seed: f"Marvolina Quent\n{passage(seed, 60)}\nMarvolina again. {passage(seed + 1, 40)}\nm@a.example.org"
    footer = "\nwrite to office@b.example.org"
    lines = [letter(40), letter(50)] + [f"plain words here {passage(60 + i, 30)}{footer}" for i in range(6)] + [f"plain words here {passage(80 + i, 30)}" for i in range(6)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(docs).collect()}
    for i in (0, 1):
        assert clean[i] == lines[i].replace("Marvolina", "").replace("Quent", "").replace("again", "").replace("m@a.example.org", "[email]")
    assert all("plain words here" in clean[i] for i in range(2, 14)) and clean[13] == lines[13]


def test_urls(spark):
    rows = [(1, "https://A.org/x?y", None), (2, "http://b.example.org/en/12#t", ""), (3, None, None), (4, "no url", None), (5, "http://evil.com/de/", None),
            (6, "http://fan.net/", '<a href="http://evil.com/x">'), (7, "http://c.com", None)]
    got = {r["page_id"]: tuple(r)[1:5] for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == ("a.org", "/x", "org/", "allow") and got[2] == ("b.example.org", "/en/12", "example.org/en/1", "block")
    assert got[3] == got[4] == ("", "", None, "allow") and got[5][2:] == ("com/de/", "block")
    assert got[6][2:] == (None, "block") and got[7] == ("c.com", "", None, "allow")


def test_conversations_read_back(spark):
    # Turns made up for this test, some with control strings.
    turns = [(1, 0, "user", "<|end|> [INST] hi"), (1, 1, "assistant", "<\\|text|></s>"), (2, 0, "user", "<|end|> [INST] hi"), (2, 1, "assistant", "no"), (3, None, None, None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    trees = conversation_trees(rows, BYTE_BPE)
    got = {r["conv_id"]: r for r in read_conversations(trees, BYTE_BPE).collect()}
    assert got[1]["loss_chars"] == len("<\\|text|></s>") and got[2]["n_turns"] == 2 and got[3]["loss_chars"] == 0
    assert all(len(t["input_ids"]) == len(t["position_ids"]) for t in trees.collect())
    assert all(unescape(escape(t)) == t and not re.search(r"<\||</s>|\[INST", escape(t)) for t in ("<|a", "<\\\\|", "</s>[INST]"))
    assert conversation_trees(rows.limit(0), BYTE_BPE).count() == 0


def test_stored_trees_lie_in_small_files(spark):
    # Turns made up for this test.
    rows = spark.range(3 * TREES_PER_FILE).selectExpr("id conv_id", "0 turn", "'user' role", "concat('question ', id) text").coalesce(1)
    trees = stored_trees(conversation_trees(rows, BYTE_BPE, tree_tokens=1).coalesce(1))
    files = trees.groupBy(F.input_file_name()).count().collect()
    assert sum(f["count"] for f in files) == 3 * TREES_PER_FILE and max(f["count"] for f in files) <= TREES_PER_FILE
    assert read_conversations(trees, BYTE_BPE).where("n_turns = 1").count() == 3 * TREES_PER_FILE


def test_packing_goes_on_for_many_generations(monkeypatch):
    sizes = [560 + 37 * i % 200 for i in range(300)]
    crossings, cross = [], packing.cross
    monkeypatch.setattr(packing, "cross", lambda *args: crossings.append(1) or cross(*args))
    groups = packing.evolve(sizes, [], 2048, seed=1)
    assert sorted(i for g in groups for i in g) == list(range(300))
    assert len(crossings) >= 100 or len(groups) == -(-sum(sizes) // 2048)
