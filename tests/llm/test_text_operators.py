"""Text operators against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripmart.llm import language_model, mixing, packing, secret_scan, sharding, tool_calls, toxicity, winnowing
from tripmart.llm.components import connected_components
from tripmart.llm.near_duplicates import near_duplicates
from tripmart.llm.quality_rules import keep_good_documents, measure_quality
from tripmart.llm.tool_calls import link_tool_calls

SCHEMA = "doc_id long, text string, lang string, source string, size int, shard string"
PROSE = " ".join(f"w{i % 37}x{i % 11}" for i in range(120))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Null, empty, blank, one-word and very long texts, repeated rows, near copies, a null id."""
    near = PROSE.replace("w5x5 ", "changed ", 1)
    made = [
        (1, PROSE), (2, PROSE), (3, near), (4, None), (5, ""), (6, " \n\t "), (7, "one"), (8, "One"), (9, "a b c d e " * 4000),
        (10, "the cat and the dog of this house\n" * 3), (11, "é ü 漢字 😀 \x1c x"), (None, PROSE + " end"), (12, "x y"), (12, "x y"),
    ] + [(20 + i, " ".join(f"{i}v{j}" for j in range(30))) for i in range(20)]
    return [(i, t, "en" if n % 3 else None, f"src{n % 4}", n, "own") for n, (i, t) in enumerate(made)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        w = [x.lower() for x in words(text)]
        if doc_id is not None:
            sets[doc_id] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)


def test_long_lists_lose_no_link(spark):
    base = [f"t{i}" for i in range(150)]
    texts = []
    for i in range(90):
        own = list(base)
        for j in range(i % 7):
            own[(i * 13 + j * 29) % 150] = f"n{i}x{j}"
        texts.append((i, " ".join(own)))
    sets = [{tuple(w[i : i + 3]) for i in range(148)} for w in (t.split() for _, t in texts)]
    group = list(range(90))
    for _ in range(90):
        before = list(group)
        for a, b in combinations(range(90), 2):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 3, 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_links_are_stored_before_components_are_built(spark, docs, monkeypatch):
    """Links still to be computed would take a second Python process in each task that joins them."""
    plans = []

    def joined(links, *args):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return connected_components(links, *args)

    monkeypatch.setattr("tripmart.llm.near_duplicates.connected_components", joined)
    near_duplicates(docs)
    assert len(plans) == 3
    assert not [plan for plan in plans if re.search("InArrow|InPandas", plan)]


def test_quality_measures_match_plain_counts(docs, rows):
    for row in measure_quality(docs).collect():
        w = words(row.text)
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {j for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (row.text or "").split("\n") if words(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {4, 5, 6, 7, 9}.isdisjoint(r.doc_id for r in kept.collect())


def test_fingerprints_find_shared_passages(spark):
    passage = " ".join(f"p{i}" for i in range(winnowing.GRAM_WORDS + winnowing.WINDOW_GRAMS - 1))
    pairs = [(i, " ".join(f"a{i}b{j}" for j in range(i)) + f" {passage} tail{i}") for i in range(40)] + [(40, None), (41, "")]
    rows = winnowing.winnow(spark.createDataFrame(pairs, "doc_id long, text string"), "text", "own").collect()
    prints = [set(r.own_hashes) for r in rows]
    assert all(prints[a] & prints[b] for a, b in combinations(range(40), 2))
    assert prints[40] == prints[41] == set()


def test_mixture_follows_budgets(spark):
    # One source holds most rows; the small one runs short and its sibling takes up the rest.
    rows = [(i, "a b c d", "en", "big" if i < 900 else "small") for i in range(1000)] + [(2000 + i, "e f", "de", "other") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix_sources(docs, {"lang": F.col("lang"), "source": F.col("source")}, {"lang": {"en": 3.0}}, 4000, most_epochs=2)
    tokens = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.count_words(F.col("text"))).alias("n")).collect()}
    assert tokens["small"] == 800 and abs(tokens["big"] - 2200) < 4 and abs(tokens["other"] - 1000) < 2


def test_shards_have_equal_bytes_and_gapless_slots(spark, docs):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    shards = {}
    for row in sharding.shard_by_bytes(many, 4).collect():
        shards.setdefault(row["shard"], []).append((row.slot, row["size"]))
    sizes = [sum(s for _, s in rows) for rows in shards.values()]
    assert len(shards) == 4 and max(sizes) - min(sizes) <= 200
    assert all(sorted(s for s, _ in rows) == list(range(len(rows))) for rows in shards.values())
    assert sharding.shard_by_bytes(docs, 2).count() == docs.count()
    assert sharding.shard_by_bytes(docs.limit(0), 2).count() == 0


def test_packing_round_trip(docs, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    direct = Tokenizer.from_file(path)
    monkeypatch.setattr(packing, "GROUP_PIECES", 5)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    pieces = packing.token_pieces(docs, path)
    ids = {}
    for row in pieces.orderBy("doc_id", "piece").where("doc_id != 12").collect():
        ids[row.doc_id] = ids.get(row.doc_id, b"") + bytes(row.ids)
    for doc_id, packed in ids.items():
        want = direct.encode(texts[doc_id], add_special_tokens=False).ids + [0]
        assert packed == b"".join(x.to_bytes(4, "little") for x in want)
    sequences = {}
    for row in packing.pack(pieces.drop("ids")).collect():
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sum(map(len, sequences.values())) == pieces.count()
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 2048


def test_words_of_known_parts_are_not_tokenized_again():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    direct, words = Tokenizer.from_file(path), packing.WordIds(path, 2)
    for part in ("caf\u00e9", "house", ".!!", *"0123456789"):
        words[part.encode()]
    words.tokenizer = None
    for word in ("20180731", "house.!!", "caf\u00e9.!!", "unseenword.!!"):
        want = direct.encode(word, add_special_tokens=False).ids
        assert words[word.encode()] == b"".join(x.to_bytes(2, "little") for x in want)


def test_packed_documents_keep_their_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Repeated rows and a text longer than a sequence.
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (1, "other words"), (None, None), (2, "x y z " * 2000)], "doc_id long, text string")
    packed = packing.pack_documents(docs, path).collect()
    columns = ("doc_id", "piece", "start", "length", "ids")
    want = Counter(tuple(r[c] for c in columns) for r in packing.token_pieces(docs, path).collect())
    assert Counter(tuple(r[c] for c in columns) for r in packed) == want
    sequences = {}
    for row in sorted(packed, key=lambda r: r.offset):
        sequence = sequences.setdefault(row.sequence_id, bytearray())
        assert len(sequence) == 4 * row.offset
        sequence += row.ids
    assert max(map(len, sequences.values())) == 4 * packing.SEQUENCE_TOKENS


def test_language_model_base_scores(docs, rows):
    import math

    trained = Counter()
    for doc_id, text, *_ in rows:
        if doc_id != 3:
            trained.update([*(x.lower() for x in words(text)), "\n"])
    total, kinds = sum(trained.values()), len(trained)
    for row in language_model.score_texts(docs, F.col("doc_id") == 3).collect():
        text = next(r[1] for r in rows if r[0] == row.doc_id)
        tokens = [*(x.lower() for x in words(text)), "\n"]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in trained for t in tokens), total)
        assert math.isclose(row.base_score, sum(math.log10((trained[t] + 1) / (total + kinds + 1)) for t in tokens), rel_tol=1e-9)
        assert row.score <= 0


def test_filter_finds_every_count_in_blocks_of_any_size(spark, monkeypatch):
    import numpy as np
    import pyarrow as pa

    texts = [" ".join(f"a{i}b{j}" for j in range(50)) for i in range(200)] + ["often seen"] * 40
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    scores = []
    for block_bytes in (language_model.BLOCK_BYTES, 4000):
        monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
        training = docs.select("text")
        table = language_model.build_filter(language_model.count_words(training), language_model.count_pairs(training, 32), 32)
        assert (len(table.blocks) > 1) == (block_bytes == 4000)
        pairs = Counter(np.concatenate([language_model._pairs(t, s) for _, t, s in language_model._sequences(pa.array(texts))]).tolist())
        levels = table.levels(np.array(list(pairs), np.uint64))
        exact = language_model._level(np.array(list(pairs.values())))
        assert (levels >= exact).all() and (levels == exact).mean() > 0.97
        unseen = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64) * np.uint64(2)
        assert (table.levels(unseen) > 0).mean() < 0.03
        scores.append({r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") % 7 == 2).collect()})
    assert scores[0].keys() == scores[1].keys() and all(abs(scores[1][i] - x) < 1e-9 for i, x in scores[0].items())


def test_toxicity_on_held_out_texts(spark):
    # Insults are made up for the test.
    rows = [(i, f"plain words number {i % 17} of a calm text" + (" you zorgblat fool" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (999, None, 0), (1000, "", 0)], "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.col("doc_id") % 4 == 2)
    wrong = scored.join(docs, "doc_id").where("held_out AND predicted != toxic").count()
    assert wrong == 0 and scored.count() == 402
    assert scored.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_toxicity_of_empty_tables_and_repeated_rows(spark):
    # Texts and labels are made up for the test.
    docs = spark.createDataFrame([(1, "calm", 7.0), (1, "calm", 7.0), (None, "x", None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 0), (1, 0), (None, 1)], "doc_id long, toxic int")
    held_out = F.col("doc_id") % 4 == 2
    assert toxicity.score_toxicity(docs.limit(0), labels, held_out).count() == 0
    for known in (labels, labels.limit(0)):
        rows = toxicity.score_toxicity(docs, known, held_out).collect()
        assert len(rows) == 3 and len({r.score for r in rows}) == 1 and {r.predicted for r in rows} == {0}


def test_toxicity_features_are_the_distinct_character_runs():
    texts = ["Abcabcabcabc dé", "", None, "xy", "漢字😀 " * 9]
    found = {low + i: set() for low, high, *_ in toxicity._grams(pa.array(texts)) for i in range(high - low)}
    for low, _, owner, bucket in toxicity._grams(pa.array(texts)):
        for i, b in zip(owner, bucket):
            found[low + i].add(b)
    for i, text in enumerate(texts):
        padded = (text or "").lower() + "\0" * 8
        runs = {padded[at : at + n] for n in toxicity.GRAM_SIZES for at in range(len(text or ""))}
        assert len(found[i]) == len(runs)


def test_calibration_finds_the_line_behind_the_labels():
    draw = np.random.default_rng(5)
    margins = draw.normal(-1, 2, 50_000)
    labels = (draw.random(50_000) < 1 / (1 + np.exp(-(2.5 * margins + 1)))).astype(float)
    slope, shift = toxicity._calibration(margins, labels)
    assert abs(slope - 2.5) < 0.1 and abs(shift - 1) < 0.1
    # Cleanly separated labels still give finite odds in the right order.
    slope, shift = toxicity._calibration(np.array([-2.0, -1, 1, 2]), np.array([0.0, 0, 1, 1]))
    assert 0 < slope < 100 and np.isfinite(shift)


def test_secrets_are_redacted_and_look_alikes_stay(spark):
    # All values are made up for the test.
    secret, digest = "9f1c04b7aa1e5d3388c0f2d4e6b8a79013c5d7e9", "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"
    docs = spark.createDataFrame([(1, f'api_token = "{secret}" here'), (2, f"commit {digest} fixed it"), (3, None), (None, "")], "doc_id long, text string")
    forest = secret_scan.train_forest(secret_scan.example_findings(spark, 3000))
    texts = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, forest).collect()}
    assert texts == {1: f'api_token = "{secret_scan.REDACTED}" here', 2: f"commit {digest} fixed it", 3: None, None: ""}


def test_short_and_unquoted_credentials_are_redacted(spark):
    # All values are made up for the test.
    texts = [
        ("set api_key=9f1c04b7aa1e5d3388c0f2d4e6b8a79013c5d7e9 now", "set api_key=[secret] now"), ("password: 'tR7#qz!Lw2' ok", "password: '[secret]' ok"),
        ('secret = "QxvRtzKpWmNbGhJd"', 'secret = "[secret]"'), ("password: string", None), ("the key: remember to water the plants", None)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    forest = secret_scan.train_forest(secret_scan.example_findings(spark))
    found = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, forest).collect()}
    assert found == {i: clean or t for i, (t, clean) in enumerate(texts)}


def test_redaction_knows_where_a_text_comes_from(spark):
    # The value is made up for the test; the forest learns to go by the path alone.
    value = "9f1c04b7aa1e5d3388c0f2d4e6b8a79013c5d7e9"
    seen = [(secret_scan.describe(value, "token = ", "", path), int(path == "src")) for path in ("src", "test") * 50]
    forest = secret_scan.train_forest(spark.createDataFrame(seen, "features array<double>, label int"))
    docs = spark.createDataFrame([(1, f"token = {value}", "src"), (2, f"token = {value}", "test")], "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, forest, "source").collect()}
    assert texts == {1: "token = [secret]", 2: f"token = {value}"}


def test_tool_calls_are_ordered_and_checked(spark):
    # The conversation is made up for the test.
    schema = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}}
    said = spark.createDataFrame([(1, 0, "user", "hi"), (2, 0, "user", None)], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame([
        (1, 1, "second", "add", '{"b":1, "a":2}', ["first"]), (1, 1, "first", "add", '{"a":"x"}', []), (1, 1, "loop", "add", '{"a":1}', ["loop"]),
        (1, 2, "third", "add", "{", None)], "conv_id long, turn long, call_id string, tool string, arguments string, uses array<string>")
    results = spark.createDataFrame([(1, "second", "3"), (1, "first", "2"), (1, "lost", "?")], "conv_id long, call_id string, text string")
    found = {(r.call_id, r.step): r for r in link_tool_calls(said, calls, results, schema).where("conv_id = 1").collect()}
    assert found["first", 1]["rank"] < found["second", 1]["rank"] and found["second", 2]["rank"] == 1
    assert {k[0]: r.status for k, r in found.items() if k[1] == 1} == {
        "second": "ok", "first": "arguments.a is not of type integer", "loop": "circular", "third": "arguments are not JSON"}
    assert found["lost", 2].status == "no call"
    assert found["second", 1].json == '{"role":"assistant","tool_call":{"arguments":{"a":2,"b":1},"id":"second","name":"add"}}'


def test_long_chains_of_calls_take_few_rounds(spark, monkeypatch):
    # The calls are made up for the test: a chain, a lattice with ways of unequal length, and circles with followers.
    uses = {f"c{i}": [f"c{i - 1}"] if i else [] for i in range(100)}
    uses |= {f"l{i}": [f"l{j}" for j in (i - 1, i - 3) if j >= 0] for i in range(12)} | {"end": ["c99", "l11", "c50", "unknown"]}
    uses |= {"x": ["y"], "y": ["z", "c3"], "z": ["x"], "after": ["x", "c1"], "self": ["self"]}
    want = {f"c{i}": i for i in range(100)} | {f"l{i}": i for i in range(12)} | {"end": 100} | dict.fromkeys(["x", "y", "z", "after", "self"])
    rounds = []
    monkeypatch.setattr(tool_calls, "checkpointed", lambda df, f=tool_calls.checkpointed: rounds.append(1) or f(df))
    calls = spark.createDataFrame([(1, c, u) for c, u in uses.items()], "conv_id long, call_id string, uses array<string>")
    assert {r.call_id: r["rank"] for r in tool_calls._ranked(calls).collect()} == want
    assert len(rounds) < 15
