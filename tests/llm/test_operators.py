"""Corpus operators against brute-force versions and round trips, over made-up texts that include odd rows."""

from __future__ import annotations

import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bazaar.llm import decontaminate, grid_join, id_files, language, mixing, packing, quality, sentence_spans, shingle_join, toxicity
from bazaar.llm.tokens import read_tokenizer, text_encoder

SCHEMA = "doc_id long, text string, lang string, n_shingles string, repeated_at string"
LETTERS = "etaoinshrdlu"


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x20\x09-\x0d]+", lower)


def prose(rng, n):
    words = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(2, 7))) for _ in range(n)]
    return " ".join(w + ("." if k % 9 == 8 else "") for k, w in enumerate(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: exact and near copies, a shared passage, and null, empty, blank, one-word and long ones."""
    rng = random.Random(5)
    passage = prose(rng, 60) + "."
    texts = [None, "", " \n", "Word", "word", "é è", "123 !!", prose(rng, 20_000)]
    for _ in range(12):
        base = prose(rng, rng.randint(60, 200))
        texts += [base, base, base.upper()]
        for _ in range(4):
            changed = base.split(" ")
            for _ in range(rng.randint(1, 6)):
                changed[rng.randrange(len(changed))] = "zz" + str(rng.random())
            texts.append(" ".join(changed))
    texts += [f"{prose(rng, 30)}.\n{passage}\n{prose(rng, 30)}" for _ in range(6)]
    return [(i * 3, t, "xx" if i % 2 else None, "clash", None) for i, t in enumerate(texts)], passage


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows[0], SCHEMA).repartition(3).cache()


def components(nodes, linked):
    root = {n: n for n in nodes}
    for n in nodes:
        for m in nodes:
            if m < n and linked(n, m):
                a, b = root[n], root[m]
                root = {k: min(a, b) if v in (a, b) else v for k, v in root.items()}
    return root


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (2, 100)])
def test_near_duplicates_match_all_pairs(docs, rows, size, percent):
    sets = {}
    for i, text, *_ in rows[0]:
        w = words_of(text)
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()

    def linked(a, b):
        common = len(sets[a] & sets[b])
        return bool(common) and 100 * common >= percent * len(sets[a] | sets[b])

    want = components(list(sets), linked)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(docs, size, percent).collect()}
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}


def test_large_tiles_are_split(docs, monkeypatch):
    want = {tuple(r) for r in shingle_join.near_duplicates(docs, 5, 60).collect()}
    monkeypatch.setattr(shingle_join, "CELL_DOCUMENTS", 3)
    assert {tuple(r) for r in shingle_join.near_duplicates(docs, 5, 60).collect()} == want


def test_similar_documents_are_compared_in_one_cell(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "CELL_DOCUMENTS", 3)
    schema = "tile long, band long, row int, col int, own boolean, doc_id long, n_shingles long, peer long"
    trio = [(tile, 5, 0, 0, True, i, 40, 1) for tile in (1, 7, 8) for i in (1, 2, 3)]  # three documents that share three tiles
    crowd = [(tile, 5, 0, 0, True, i, 40, 10) for tile in (10, 20) for i in (10, 11, 12, 13)]  # too many for a cell
    got = [tuple(r) for r in shingle_join.gather_groups(spark.createDataFrame(trio + crowd, schema)).collect()]
    assert sorted(got) == sorted([(1, -1, 0, 0, True, i) for i in (1, 2, 3)] + [r[:6] for r in crowd])


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(5, 8))
    x = np.concatenate([centers[k % 5] + rng.normal(size=8) * 0.25 for k in range(90)]).reshape(-1, 8)
    x[40:44] = x[3]
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7]
    vectors = [[float(v) for v in row] for row in x] + odd
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    want = components(list(range(len(x))), lambda a, b: near[a, b]) | {k: k for k in range(len(x), len(vectors))}
    got = grid_join.near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got.collect()}
    links = [int(n) - 1 for n in near.sum(axis=1)] + [0] * len(odd)
    assert got == {k: (links[k], want[k], want[k] == k) for k in range(len(vectors))}


def test_near_vectors_shuffle_no_blocks(spark, monkeypatch):
    """Every block meets every other here; what is shuffled must not grow with their pairs."""
    plans = []
    save = grid_join.Staging.save

    def keep_plan(self, table):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return save(self, table)

    monkeypatch.setattr(grid_join.Staging, "save", keep_plan)
    monkeypatch.setattr(grid_join, "BLOCK", 16)
    x = np.random.default_rng(5).normal(size=(300, 8))
    near = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = near @ near.T >= 0.9
    table = spark.createDataFrame([(k, [float(v) for v in row]) for k, row in enumerate(x)], "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r["n_links"] for r in grid_join.near_vectors(table).collect()}
    assert got == {k: int(n) - 1 for k, n in enumerate(near.sum(axis=1))}
    joined = [plan for plan in plans if "other_vectors" in plan]
    assert len(joined) == 1
    assert "Exchange" not in joined[0]


def test_passages_match_a_plain_search(spark, docs, rows):
    items = [(1, rows[1]), (2, None), (3, "!!"), (4, "word"), (5, "Nowhere " * 12), (6, " ".join(words_of(rows[1])[3:9]))]
    pattern = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = {}
    for item, text in items:
        w = pattern.findall((text or "").lower())
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {r["doc_id"]: r for r in found}
    for i, text, *_ in rows[0]:
        w = pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hits, owners = set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hits.update(range(k, k + len(window)))
                    owners |= names
        assert (found[i]["n_words"], found[i]["hits"], found[i]["items"]) == (len(w), sorted(hits), sorted(owners))
        assert bool(found[i]["spans"]) == bool(hits)


def test_passages_of_a_large_benchmark(spark, docs, rows, monkeypatch):
    words = rows[1].split(" ")
    items = [(k, " ".join(words[k : k + 14])) for k in range(0, 45, 3)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = docs.selectExpr("IF(doc_id % 2 = 0, NULL, doc_id % 5) AS doc_id", "text")
    want = sorted(map(repr, decontaminate.find_passages(table, benchmark).collect()))
    clean = sorted(map(repr, decontaminate.without_passages(table, benchmark).collect()))
    monkeypatch.setattr(decontaminate, "AUTOMATON_CHARACTERS", 400)
    assert sorted(map(repr, decontaminate.find_passages(table, benchmark).collect())) == want
    assert sorted(map(repr, decontaminate.without_passages(table, benchmark).collect())) == clean
    assert 0 < len(clean) < len(want) == len(rows[0])


def test_repeated_passages_stay_once(docs, rows):
    got = {r["doc_id"]: r for r in sentence_spans.remove_repeats(docs).collect()}
    holders = [i for i, t, *_ in rows[0] if t and rows[1] in t]
    assert [i for i in holders if rows[1] in got[i]["text"]] == holders[:1]
    rest = {i: t.replace(rows[1] + "\n", "") for i, t, *_ in rows[0] if i in holders[1:]}
    assert all(got[i]["text"] == t for i, t in rest.items())
    assert got[0]["text"] is None and got[3]["text"] == "" and got[21]["n_removed"] == 0
    assert got[0]["n_shingles"] == "clash"


def test_repeated_passages_without_full_stops(spark):
    # Made-up words without full stops, after a different number of words and in lines of different length each time.
    rng = random.Random(8)
    for n in (50, 80, 300):
        passage = prose(rng, n).replace(".", "").split(" ")
        texts = []
        for before, width in ((7, 1000), (13, 1000), (0, 1000), (29, 9), (4, 14)):
            lines = ["\n" * (k % width == width - 1) + w for k, w in enumerate(passage)]
            texts.append(" ".join([*prose(rng, before).replace(".", "").split(" "), *lines, *prose(rng, 15).replace(".", "").split(" ")]))
        got = sentence_spans.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
        assert got[0]["text"] == texts[0]
        for row, text in zip(got[1:], texts[1:], strict=True):
            left = len(row["text"].split())
            assert len(text.split()) - n <= left <= len(text.split()) - n + 25


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    path = f"{tmp_path}/ids"
    id_files.write_ids(docs, "byte_bpe_50k.json", path)
    tokenizer = Tokenizer.from_str(read_tokenizer(spark, "byte_bpe_50k.json"))
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t, *_ in rows[0]}
    assert {r["doc_id"]: r["ids"] for r in id_files.read_documents(spark, path).collect()} == want
    start = 0
    for row in id_files.document_index(spark, path).orderBy("doc_id").collect():
        ids = want[row["doc_id"]]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**k for k in range(30)])
    lengths = id_files.code_lengths(counts, 8)
    assert lengths.max() <= 8 and (0.5**lengths).sum() == 1
    assert (np.diff(lengths) <= 0).all()


def test_packing_places_every_id_once(docs, rows):
    pieces = packing.pack_documents(docs, "word_bpe_49k.json", capacity=256).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    assert set(by_doc) == {r[0] for r in rows[0]}
    for parts, start, total in ((by_doc, "start", None), (by_sequence, "offset", 256)):
        for own in parts.values():
            own.sort(key=lambda p: p[start])
            ends = np.cumsum([p["length"] for p in own])
            assert [p[start] for p in own] == [0, *ends[:-1]]
            assert ends[-1] <= total if total else ends[-1] == own[0]["doc_tokens"]
    assert sum(p["length"] for p in pieces) >= 0.9 * 256 * len(by_sequence)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_encode_like_the_tokenizers_library(spark, name):
    rng = random.Random(1)
    pieces = [*"ab'sZé  \n\t\x1c 　.,!1́İΣ\x85", "'ll", " <|endoftext|> ", "<|endoftext|>", "<|ENDOFTEXT|>", "\r\n"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 30))) for _ in range(2000)]
    content = read_tokenizer(spark, name)
    tokenizer = Tokenizer.from_str(content)
    for text, ids in zip(texts, text_encoder(content)(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_language_of_held_out_texts(spark):
    # Two made-up languages that share letters but not their order.
    rng = random.Random(2)
    syllables = {"aa": ["tan", "rol", "sen"], "bb": ["nat", "lor", "nes"]}
    texts = [(k, " ".join("".join(rng.choices(syllables[n], k=2)) for _ in range(30)), n) for k in range(80) for n in [("aa", "bb")[k % 2]]]
    table = spark.createDataFrame([*texts, (80, None, "aa"), (81, "12 !", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.identify(table, language.learn_profiles(table.where("doc_id < 40"))).collect()}
    assert all(found[k]["lang_pred"] == n for k, _, n in texts)
    assert found[80]["lang_pred"] == found[81]["lang_pred"] == "und"
    assert {r["lang_pred"] for r in language.identify(table, {}).collect()} == {"und"}


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose; a tenth holds an invented insult, a tenth shouts."""
    rng = random.Random(4)
    out = []
    for k in range(600):
        text = prose(rng, 80)
        if k % 10 == 0:
            text = text.replace(". ", " grumbleworth snikk. ")
        out.append((k, text.upper().replace(" ", "!! ") if k % 10 == 1 else text, int(k % 10 == 0), 0 if k % 10 == 1 else 2 - int(k % 10 == 0)))
    return spark.createDataFrame([*out, (600, None, None, None), (601, "", 0, None)], "doc_id long, text string, toxic int, grade int")


def test_toxicity_of_held_out_texts(labelled):
    model = toxicity.learn_toxicity(labelled.where("doc_id < 450").select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    found = toxicity.score_toxicity(labelled, model).collect()
    assert len(found) == 602
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 10 == 0 and r["doc_id"] < 600) for r in found)


def test_grades_of_held_out_texts(labelled):
    model = quality.learn_quality(labelled.where("doc_id < 450").select("doc_id", "text"), labelled.select("doc_id", "grade"), 3)
    assert (np.diff(model.thresholds) > 0).all()
    found = {r["doc_id"]: r for r in quality.grade_texts(labelled, model, least_grade=1).collect()}
    assert len(found) == 602
    assert all((found[k]["tail_probability"] >= 0.5) == (k % 10 != 1) for k in range(450, 600))


def test_scores_count_words_and_prefer_known_text(spark, docs, rows):
    from collections import Counter
    from math import log10

    table = docs.selectExpr("doc_id", "text", "doc_id % 7 = 2 AS held_out")
    counts = Counter(w for i, t, *_ in rows[0] if i % 7 != 2 for w in [*words_of(t), None])
    total, distinct = sum(counts.values()), len(counts)
    found = {r["doc_id"]: r for r in mixing.score_texts(table).collect()}
    for i, text, *_ in rows[0]:
        tokens = [*words_of(text), None]
        base = sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert found[i]["base_score"] == pytest.approx(base)
        assert found[i]["score"] < 0


def test_scores_are_mixed_decision_by_decision_through_each_text(spark):
    """Every score against plain loops: contexts cross words, and a text's weights are kept from word to word."""
    rng = random.Random(3)
    vocabulary = [prose(rng, 1) for _ in range(30)]  # made-up words
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.choice((0, 3, 90, 300)))) for _ in range(24)]
    table = [(i, t, i % 4 == 0) for i, t in enumerate(texts)]
    symbols = [[*b"".join(w.encode() + b" " for w in words_of(t)), mixing.END] for t in texts]
    follows = np.zeros((mixing.SYMBOLS, mixing.SYMBOLS), dtype=np.int64)
    for i, _, held_out in table:
        for before, symbol in zip([32, *symbols[i]], symbols[i], strict=False):
            follows[before, symbol] += not held_out
    paths = mixing.build_paths(follows)

    def decisions(text):
        word = 0
        for at, symbol in enumerate(text):
            before = text[at - 1] if at else 32
            word = at if before == 32 else word
            contexts = [(n, *text[max(0, at - n) : at]) for n in mixing.ORDERS] + [("word", *text[word:at])]
            way = before * mixing.SYMBOLS + symbol
            for step in range(paths.begins[way], paths.begins[way] + paths.depth[way]):
                yield [(c, int(paths.nodes[step])) for c in contexts], int(paths.turns[step])

    counts = {}
    for i, _, held_out in table:
        for keys, turn in [] if held_out else decisions(symbols[i]):
            for key in keys:
                counts.setdefault(key, [0, 0])[turn] += 1

    def log10_chance(text):
        base, extra = np.array(mixing.STARTING_WEIGHTS)
        total, changes, since, done = 0.0, np.zeros((2, len(base))), 0, 0
        for keys, turn in decisions(text):
            seen = np.array([counts.get(key, [0, 0]) for key in keys]) + 0.4
            x = np.round(np.log(seen[:, 1] / seen[:, 0]) * mixing.ODDS_STEPS) / mixing.ODDS_STEPS
            clear = abs(x[-1]) > 1
            chance = 1 / (1 + np.exp(-(x @ (base + clear * extra))))
            total += np.log10(chance if turn else 1 - chance)
            changes += np.outer([1, clear], (turn - chance) * x)
            since, done = since + 1, done + 1
            if since == next(size for begin, size in reversed(mixing.STEPS) if done - since >= begin):
                base, extra = base + mixing.RATE * changes[0], extra + mixing.RATE * changes[1]
                changes, since = np.zeros_like(changes), 0
        return total

    scores = {r["doc_id"]: r["score"] for r in mixing.score_texts(spark.createDataFrame(table, "doc_id long, text string, held_out boolean")).collect()}
    for i, text in enumerate(symbols):
        assert scores[i] == pytest.approx(log10_chance(text), rel=0.005, abs=0.3)  # a few contexts share a counter


def test_long_words_score_the_same_in_segments(monkeypatch):
    rng = random.Random(9)
    tokens = mixing.find_tokens(pa.array(["".join(rng.choice(LETTERS) for _ in range(n)) for n in (2400, 0, 3, 5400)]))
    symbol, first = mixing.spell(tokens, np.arange(len(tokens.hashes)))
    follows = np.random.default_rng(1).integers(0, 50, (mixing.SYMBOLS, mixing.SYMBOLS))
    odds = np.random.default_rng(0).integers(-60, 60, (mixing.CONTEXTS, 1 << mixing.SLOT_BITS)).astype(np.int8)
    model = mixing.Model("made up", odds, mixing.build_paths(follows))
    monkeypatch.setattr(mixing, "RATE", 0.0)
    whole = mixing.symbol_logs(symbol, first, model)
    monkeypatch.setattr(mixing, "SEGMENT", 700)
    assert mixing.symbol_logs(symbol, first, model) == pytest.approx(whole, rel=1e-4)


def test_spelling_a_few_words_leaves_the_rest_of_a_batch_alone():
    tokens = mixing.find_tokens(pa.array(["kolo miru " * 400_000]))  # made-up words
    tracemalloc.start()
    symbol, _ = mixing.spell(tokens, np.array([0, 1, len(tokens.hashes) - 1]))
    assert tracemalloc.get_traced_memory()[1] < len(tokens.data) / 10
    tracemalloc.stop()
    assert symbol.tolist() == [*b"kolo miru ", mixing.END]


def test_next_symbols_have_chances_that_add_up(monkeypatch):
    """Whatever comes next: the chances of all symbols after the same text sum to one."""
    follows = np.random.default_rng(1).integers(0, 50, (mixing.SYMBOLS, mixing.SYMBOLS))
    odds = np.random.default_rng(0).integers(-60, 60, (mixing.CONTEXTS, 1 << mixing.SLOT_BITS)).astype(np.int8)
    model = mixing.Model("made up", odds, mixing.build_paths(follows))
    symbol = np.concatenate([[97, 98, 99, 97, 98, k] for k in range(mixing.SYMBOLS)])
    logs = mixing.symbol_logs(symbol, np.arange(0, len(symbol) + 1, 6), model)
    assert np.exp(logs[5::6]).sum() == pytest.approx(1, rel=1e-4)


def test_scores_follow_the_corpus_of_their_own_call(spark):
    # Made-up words; two corpora are learned in turn in one session.
    held_out = [(0, "kolo miru " * 20, True)]
    corpora = [[(k, f"{words} " * 30, False) for k in range(1, 9)] for words in ("kolo miru", "xyx quq")]
    seen = [[], []]
    for turn in range(6):
        table = spark.createDataFrame(corpora[turn % 2] + held_out, "doc_id long, text string, held_out boolean")
        seen[turn % 2].append(mixing.score_texts(table).where("held_out").first()["score"])
    assert seen[0] == [pytest.approx(seen[0][0])] * 3 and seen[1] == [pytest.approx(seen[1][0])] * 3
    assert seen[0][0] > seen[1][0]


def test_pipeline_tells_rows_apart_without_ids(spark, tmp_path):
    # Made-up texts; ids repeat or are null.
    rng = random.Random(12)
    copy, near, leak, leak_2, clean, other, shared = (prose(rng, 80) + "." for _ in range(7))
    table = [
        (1, copy), (1, copy), (None, near), (None, near + " more"), (None, f"{prose(rng, 30)}. {leak}"), (None, "12 !"),
        (2, f"{leak_2} {prose(rng, 30)}"), (2, clean), (3, f"{other} {shared}"), (3, f"{shared} {prose(rng, 200)}"),
    ]
    spark.createDataFrame([(i, t, "aa") for i, t in table], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak), (2, leak_2)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
    left = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted((i or 0) for i, _ in left) == [0, 1, 2, 3, 3]
    assert (1, copy) in left and (2, clean) in left
    assert sum(shared in t for _, t in left) == 1
    assert corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").count() == 5


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert shingle_join.near_duplicates(none).count() == 0
    assert sentence_spans.remove_repeats(none).count() == 0
    assert decontaminate.contamination(none, none.selectExpr("doc_id AS item_id", "text")).count() == 0
    assert packing.pack_documents(none, "word_bpe_49k.json").count() == 0
    assert mixing.score_texts(none.selectExpr("doc_id", "text", "false AS held_out")).count() == 0
    assert language.in_known_language(none).count() == 0
    assert grid_join.near_vectors(none.selectExpr("doc_id AS vec_id", "array(1.0D) AS embedding")).count() == 0
