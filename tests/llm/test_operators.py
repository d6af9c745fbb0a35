"""Text operators against plain versions, on small rows made up for these tests."""

import os
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestar.llm import (byte_bpe, byte_convnet, decontamination, ngram_jaccard, personal_data,
                          repeated_passages, rule_ensemble, set_links, text_batches, text_outliers, token_counts,
                          training_order)
from tests.llm import brute_force

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
# Made-up texts: odd white space, scripts, special strings and very long words.
ODD_TEXTS = [None, "", " ", "\n\t ", "one", "Two words", "a  b\n\n c <|endoftext|> x<|endoftext|>", "a" * 3000,
             "▁x y▁▁z ", "é​😀\x00\x1c\x85   q", "it's we'LL 12³４ ١٢", "x " * 300, " a ", "<s> </s>", "한국어 日本語"]


def made_up_texts(count, seed=1):
    """Random prose with exact copies, near copies and a shared passage."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("aeioustrnl", k=rng.randint(1, 6))) for _ in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for _ in range(count):
        words = rng.choices(vocabulary, k=rng.choice([5, 30, 120, 400]))
        kind = rng.random()
        if kind < 0.4 and texts:
            words = rng.choice(texts).split(" ")
            for _ in range(rng.choice([0, 1, 2, 6])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        elif kind < 0.6:
            at = rng.randrange(len(words))
            words[at:at] = passage
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def rows():
    return list(enumerate([*ODD_TEXTS, *ODD_TEXTS[-3:], *made_up_texts(160)]))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Extra columns carry names that the operators use themselves."""
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    return table.select("*", F.lit(1).alias("id"), F.lit("x").alias("words"), F.lit(None).cast("long").alias("key"))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_similar_groups(docs, rows, words, percent):
    got = {r[0]: (r[1], r[2]) for r in ngram_jaccard.similar_groups(docs, words, percent).collect()}
    assert got == brute_force.similar_groups(rows, words, percent)


def test_large_groups_are_cut_into_tiles(docs, rows, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK_ROWS", 3)
    got = {r[0]: (r[1], r[2]) for r in ngram_jaccard.similar_groups(docs, 3, 80).collect()}
    assert got == brute_force.similar_groups(rows, 3, 80)


def test_one_document_of_each_group_stays(docs, rows):
    kept = ngram_jaccard.keep_one_per_group(docs, 3, 90)
    groups = brute_force.similar_groups(rows, 3, 90)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {component for _, component in groups.values()}


def test_one_of_repeated_rows_stays(spark):
    one, two = made_up_texts(2, seed=14)
    rows = [(1, one), (1, one), (2, one), (2, one), (3, two), (3, two), (4, None), (4, None), (None, two), (None, two)]
    kept = ngram_jaccard.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, two), (0, two), (1, one), (3, two), (4, None)]


def test_keys_of_unlike_texts_are_not_stored(spark):
    rng = random.Random(4)
    texts = [(i, " ".join(f"{rng.getrandbits(40):x}" for _ in range(400))) for i in range(300)]
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(folder.rglob("part-*"))
    groups = ngram_jaccard.similar_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    stored = sum(path.stat().st_size for path in set(folder.rglob("part-*")) - before)
    ranges = sum(ranges for _, ranges, _ in ngram_jaccard.SizeBounds(80).levels(396))
    assert 0 < stored < 8 * ranges * len(texts) / 2
    assert groups.where("component_id = doc_id and n_shingles = 396").count() == len(texts)


def test_overlaps_of_light_and_heavy_columns():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 90, 40)).astype(np.uint64) for _ in range(70)]
    got = set_links.overlaps(sets)
    for i in range(0, 70, 7):
        assert [got[i, j] for j in range(70) if j != i] == [len(np.intersect1d(sets[i], sets[j])) for j in range(70) if j != i]


@pytest.mark.parametrize("length", [4, 20])
def test_repeated_passages(docs, rows, length):
    cut = repeated_passages.remove_repeated_passages(docs, length)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in cut.collect()}
    assert got == brute_force.without_repeats(rows, length)


def test_repeated_passages_of_rows_with_one_id(spark):
    text = " ".join(made_up_texts(1, seed=4)[0].split(" ") * 1) + " " + " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    cut = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"] > 0) for r in cut) == [(0, False), (1, False), (1, False), (2, True)]


@pytest.mark.parametrize("most_broadcast", [10**6, 40])
def test_benchmark_hits(spark, docs, rows, most_broadcast):
    long_text = rows[-1][1] if len(rows[-1][1]) > 200 else max(t for _, t in rows if t)
    items = [(1, long_text[20:180]), (2, long_text[20:180].upper()), (3, "One"), (4, "!!"), (5, None), (6, "two  words")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_hits(docs, table, most_broadcast=most_broadcast)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}
    want = brute_force.benchmark_hits(rows, items, 10)
    assert got == want
    clean = decontamination.drop_contaminated(docs, table)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, (_, hit, _) in want.items() if not hit}


def test_text_statistics_and_rules(docs, rows):
    judged = text_outliers.judge_texts(docs.withColumns({"lang": F.lit("en"), "source": F.lit(None)}))
    got = {r["doc_id"]: r for r in judged.collect()}
    for number, text in rows:
        want = brute_force.statistics(text)
        assert tuple(got[number][1:6]) == want
        assert got[number]["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (got[number]["base_failed"] and got[number]["kept"])


def test_unusual_texts_are_rejected_and_plain_ones_kept(spark):
    plain = [t for t in made_up_texts(900, seed=2) if len(t.split(" ")) > 100]
    # Made up: every word carries a symbol.
    odd = [" ".join(w + "***" for w in t.split(" ")) for t in plain[:5]]
    table = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(plain + odd)],
                                  "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"]: r["kept"] for r in text_outliers.judge_texts(table).where("not base_failed").collect()}
    assert not any(kept[i] for i in range(len(plain), len(plain + odd)))
    assert np.mean([kept[i] for i in range(len(plain)) if i in kept]) > 0.98


def test_estimates_equal_a_plain_version_and_fit_normal_vectors(spark):
    rng, names = np.random.default_rng(5), list(text_outliers.FLOORS)
    mixing = 5 * rng.normal(size=(4, 4))
    # Made up: one group of normal vectors, and one in which a fifth of the rows lie far away.
    groups = {"a": rng.normal(size=(3000, 4)) @ mixing, "b c": rng.normal(size=(200, 4)) @ mixing}
    groups["b c"][:40] += 300
    table = spark.createDataFrame([(g, *map(float, v)) for g, rows in groups.items() for v in rows],
                                  "group string, " + ", ".join(f"{n} double" for n in names))
    for row in text_outliers.robust_moments(table, names).collect():
        mean, cov = brute_force.robust_moments(groups[row["group"]], list(text_outliers.FLOORS.values()),
                                               text_outliers.STEPS, text_outliers.CONSISTENCY)
        assert np.allclose([row[f"mean_{n}"] for n in names], mean)
        assert np.allclose([row[f"cov_{a}_{b}"] for i, a in enumerate(names) for b in names[:i + 1]],
                           cov[np.tril_indices(4)])
        apart = groups[row["group"]] - mean
        far = np.sqrt(np.sum(apart @ np.linalg.inv(cov) * apart, axis=1)) > text_outliers.FARTHEST
        assert far[:40].all() if row["group"] == "b c" else far.mean() < 0.004


def test_small_groups_are_judged_by_their_own_language(spark):
    plain = [t for t in made_up_texts(900, seed=3) if len(t.split(" ")) > 100]
    # Made up: in the second language, all words are three times as long.
    rows = [(t, "aa", str(i % 9)) for i, t in enumerate(plain)]
    rows += [(" ".join(w * 3 for w in t.split(" ")), "bb", str(i % 9)) for i, t in enumerate(plain[:150])]
    odd = [(" ".join(w * 3 for w in t.split(" ")), "aa", "1") for t in plain[150:153]]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows + odd)],
                                  "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"]: r["kept"] for r in text_outliers.judge_texts(table).where("not base_failed").collect()}
    assert not any(kept[i] for i in range(len(rows), len(rows + odd)))
    assert np.mean([kept[i] for i in range(len(rows)) if i in kept]) > 0.97


def test_token_counts(docs, rows):
    model = (TOKENIZERS / "piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = {r[0]: (r[1], r[2]) for r in token_counts.count_tokens(docs, model).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in rows}


def test_encoding_and_decoding(docs, rows):
    tokenizer = (TOKENIZERS / "byte_bpe_50k.json").read_text()
    library = Tokenizer.from_str(tokenizer)
    encoded = byte_bpe.encode_texts(docs, tokenizer)
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    assert {r[0]: r[1] for r in encoded.collect()} == want
    decoded = {r[0]: r[1] for r in byte_bpe.decode_ids(encoded, tokenizer).collect()}
    assert decoded == {i: library.decode(ids, skip_special_tokens=False) for i, ids in want.items()}


def test_known_words_take_little_room():
    bpe = byte_bpe.ByteBpe((TOKENIZERS / "byte_bpe_50k.json").read_text())
    rng = random.Random(5)
    text = " ".join("".join(rng.choices("aeioustrnl", k=9)) for _ in range(50_000))
    # Hashing keeps tables that depend on the longest text only.
    text_batches.hash_words(np.zeros(2 * len(text), dtype=np.uint8), np.array([0, 2 * len(text)]))
    tracemalloc.start()
    bpe.encode(pa.array([text]))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 150 * 50_000


def test_token_counts_while_known_words_are_dropped(monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHE_ENTRIES", 50)
    tokenizer = (TOKENIZERS / "byte_bpe_50k.json").read_text()
    library, bpe = Tokenizer.from_str(tokenizer), byte_bpe.ByteBpe(tokenizer)
    for text in made_up_texts(20, seed=4):
        assert bpe.count(pa.array([text])).tolist() == [len(library.encode(text, add_special_tokens=False).ids)]


def test_plain_words_are_cut_without_the_pattern():
    tokenizer = (TOKENIZERS / "byte_bpe_50k.json").read_text()
    library, bpe = Tokenizer.from_str(tokenizer), byte_bpe.ByteBpe(tokenizer)
    # Made-up words; the first word of a text has no space before it and is cut by the pattern.
    texts = ["one Reou.\n\u00c9ouoien (456) \u00f1ez\u0663\u0664que$$$ x1y2", "one \u4e2d\u6587\uff0c\u6587 e\u0301t\u0301a a\tb \U0001f642!a"]
    bpe.encode(pa.array(["one"]))
    bpe._pattern = None
    ids, bounds = bpe.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [
        library.encode(text, add_special_tokens=False).ids for text in texts]


def test_training_order(docs, rows, tmp_path):
    tokenizer = (TOKENIZERS / "byte_bpe_50k.json").read_text()
    library, length, per_shard = Tokenizer.from_str(tokenizer), 64, 50
    places = training_order.write_training_order(docs, tokenizer, key=9, length=length, per_shard=per_shard,
                                                 path=str(tmp_path / "shards")).collect()
    files = sorted((tmp_path / "shards").glob("part-*"))
    shards = [np.fromfile(f, dtype=[("ids", "<u2", length), ("end", "u1")]) for f in files]
    assert all(len(s) == per_shard for s in shards[:-1])
    records = np.concatenate(shards)["ids"]
    slots = training_order.permute(np.arange(len(records)), len(records), 9)
    assert sorted(slots) == list(range(len(records)))
    texts = dict(rows)
    stream = [i for n in sorted(texts) for i in [*library.encode(texts[n] or "", add_special_tokens=False).ids, 50256]]
    got = records[slots].ravel().tolist()
    assert got[:len(stream)] == stream and set(got[len(stream):]) <= {50256}
    for place in places[::20]:
        ids = np.frombuffer(files[place["shard"]].read_bytes()[place["byte"]:][:2], "<u2")
        assert ids[0] == [*library.encode(texts[place["doc_id"]] or "", add_special_tokens=False).ids, 50256][0]


def test_training_order_of_repeated_rows(spark, tmp_path):
    tokenizer = (TOKENIZERS / "byte_bpe_50k.json").read_text()
    library, length = Tokenizer.from_str(tokenizer), 16
    one, two, three = made_up_texts(3, seed=12)
    rows = [(1, one), (2, two), (2, two), (2, three), (2, two), (2, None), (3, one), (3, one), (4, three)]
    docs = spark.createDataFrame([*rows, (None, one)], "doc_id long, text string").repartition(3)
    places = training_order.write_training_order(docs, tokenizer, key=3, length=length, per_shard=10**6,
                                                 path=str(tmp_path / "shards")).collect()
    (file,) = (tmp_path / "shards").glob("part-*")
    records = np.fromfile(file, dtype=[("ids", "<u2", length), ("end", "u1")])["ids"]
    stream = records[training_order.permute(np.arange(len(records)), len(records), 3)].ravel().tolist()
    found, end = [], 0
    for place in sorted(places, key=lambda p: (p["sequence"], p["byte"])):
        found.append((place["doc_id"], stream[end:end + place["n_tokens"]]))
        end += place["n_tokens"]
    want = [(i, [*library.encode(t or "", add_special_tokens=False).ids, 50256]) for i, t in rows]
    assert sorted(found) == sorted(want)
    assert set(stream[end:]) <= {50256} and len(stream) - end < length


def test_standard_personal_data():
    rng = random.Random(3)
    # Made-up fragments that form valid and broken addresses and numbers.
    parts = ["a", "b.c", "@", "1", "23", "999", ".", "+", " ", "-", "4111111111111111", "1.2.3.4", "+1 (555) 123-4567", "_"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=12))
        assert personal_data.base_spans(text) == brute_force.personal_data(text)


def test_credentials_are_learned_and_redacted(spark):
    rng = random.Random(5)
    # Made-up keys; build numbers are no secrets.
    texts = [f'a word token = "{rng.getrandbits(160):040x}" and more' if i % 2 else
             f"see build {rng.getrandbits(80):020d} of the list" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    model = personal_data.learn_spans(docs)
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs, model).collect()}
    assert sum(found[i]["redacted"] == 'a word token = "<secret>" and more' for i in range(1, 300, 2)) > 140
    assert sum(any(s["kind"] == "secret" for s in found[i]["spans"]) for i in range(0, 300, 2)) < 5
    assert found[300]["redacted"] is None and found[301]["spans"] == []
    assert personal_data.redact_documents(docs, model).columns == docs.columns


def test_rare_credentials_are_redacted(spark):
    rng = random.Random(7)
    # Made-up keys, three in 3,000 texts with a number.
    texts = [f'a word token = "{rng.getrandbits(160):040x}" and more' if i % 1000 == 5 else f"see build {i}" for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs, personal_data.learn_spans(docs))
    changed = {r["doc_id"]: r["redacted"] for r in found.where(F.size("spans") > 0).collect()}
    assert changed == dict.fromkeys([5, 1005, 2005], 'a word token = "<secret>" and more')


def test_private_numbers_and_keys_without_standard_form(spark):
    rng = random.Random(11)
    # Made-up numbers and keys.
    key = "AKIA" + "".join(rng.choices("ABCDEFGH234567", k=16))
    cases = {
        "reach me under (555) 234-5678 today": "reach me under <number> today",
        "room 12 555-234-5678": "room 12 <number>",
        "her telephone number is 030 1234567.": "her telephone number is <number>.",
        "Account no. 1234567890": "Account no. <number>",
        f"the key {key} was left": "the key <secret> was left",
        "mail jo at corp dot example": "mail <spelled_email>",
        "on 2021-03-04 and 1.234.567 times": "on 2021-03-04 and 1.234.567 times",
        "call 3.14159265 or path lib/2021/notes-for-all": "call 3.14159265 or path lib/2021/notes-for-all",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs, personal_data.learn_spans(docs)).orderBy("doc_id").collect()
    assert [r["redacted"] for r in found] == list(cases.values())


def test_unnamed_private_spans_are_learned_from_named_ones(spark):
    rng = random.Random(13)
    # Made-up phone numbers and keys; the last ones have no word that tells what they are.
    def phone():
        return f"0{rng.randrange(20, 99)} {rng.randrange(10**6, 10**7)}"

    texts = [[f"call {phone()} now", f"token = {rng.getrandbits(160):040x}", f"see build {rng.getrandbits(80):020d} here"][i % 3]
             for i in range(900)]
    texts += [f"and then {phone()} again" for _ in range(20)] + [f"and then {rng.getrandbits(160):040x} again" for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r[0]: r["redacted"] for r in personal_data.find_personal_data(docs, personal_data.learn_spans(docs)).collect()}
    assert sum(found[i] == "and then <number> again" for i in range(900, 920)) >= 18
    assert sum(found[i] == "and then <secret> again" for i in range(920, 940)) >= 18
    assert all(found[i] == texts[i] for i in range(2, 900, 3))


@pytest.mark.parametrize("size", [16, 200, 201, 700, 100_000])
def test_long_keys_are_redacted_whole(size):
    # Made-up keys; the only digit of the second one comes late.
    for key in ("aB3/x_9+" * size)[:size], "k" * (size - 1) + "7":
        text = f'token = "{key}" and more'
        spans = personal_data.SpanModel(None, {}).choose(text, personal_data.base_spans(text))
        assert personal_data.redact(text, spans) == 'token = "<secret>" and more'


def test_rare_examples_are_all_drawn(spark, monkeypatch):
    rng = random.Random(9)
    # Made-up keys among many more long numbers.
    texts = [f"token = {rng.getrandbits(160):040x}" if i % 100 == 5 else f"see build {rng.getrandbits(80):020d}" for i in range(4000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    drawn = []
    monkeypatch.setattr(personal_data, "fit_span_model", lambda x, y, weights: drawn.append((y, weights)))
    personal_data.learn_spans(docs, most_examples=200)
    labels, weights = drawn[0]
    assert weights[labels == 1].sum() == 40 and weights.sum() == 7960
    assert (labels == 0).sum() <= 400


def test_every_example_of_a_text_counts(spark, monkeypatch):
    rng = random.Random(15)
    # Made-up keys, most of them in one text; their forms are too many to be kept apart.
    keys = [f"token = {''.join(rng.choices('abcdef0123', k=39))}a1" for _ in range(3000)]
    docs = spark.createDataFrame([(1, " ".join(keys)), (2, keys[0]), (2, keys[0]), (3, None)], "doc_id long, text string")
    seen = []
    monkeypatch.setattr(personal_data, "fit_span_model", lambda x, y, weights: seen.append((x, weights)))
    for most in (5, 100_000):
        personal_data.learn_spans(docs, most_examples=most)
    assert [weights.sum() for _, weights in seen] == [3002, 3002]
    assert len(seen[0][0]) <= 5 < len(seen[1][0]) and set(seen[0][0][:, 0]) == {personal_data.KINDS.index("secret")}


def test_quality_rules_on_held_out_texts(spark):
    good = [t for t in made_up_texts(700, seed=8) if len(t) > 100]
    rows = [(i, t if i % 3 else t.upper() + "!!", int(i % 3 > 0)) for i, t in enumerate(good)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    ensemble = rule_ensemble.learn_quality(table, table.where("doc_id % 2 = 0"))
    scores = rule_ensemble.score_quality(table, ensemble).join(table, "doc_id").where("doc_id % 2 = 1").collect()
    assert np.mean([(r["score"] >= 0.5) == r["quality"] for r in scores]) > 0.97
    kept = rule_ensemble.keep_good_texts(table, ensemble, 0.5)
    assert kept.columns == table.columns and 0 < kept.count() < len(rows)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "en", "ung", "ü"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40)), lang)
            for i, lang in enumerate(["aa", "bb"] * 200)]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "bb")], "doc_id long, text string, lang string")
    net = byte_convnet.learn_languages(table.where("doc_id % 4 < 2"))
    got = {r[0]: r[1] for r in byte_convnet.identify_languages(table, net).collect()}
    assert np.mean([got[i] == lang for i, _, lang in rows if i % 4 >= 2]) > 0.97
    assert got[900] == got[901] == "und"


def test_empty_tables(spark, empty):
    tokenizer = (TOKENIZERS / "byte_bpe_50k.json").read_text()
    items = spark.createDataFrame([], "item_id long, text string")
    labelled = empty.withColumns({"lang": F.lit("a"), "source": F.lit("b"), "quality": F.lit(1)})
    model = (TOKENIZERS / "piece_bpe_32k.model").read_bytes()
    results = [
        ngram_jaccard.similar_groups(empty), repeated_passages.remove_repeated_passages(empty),
        decontamination.benchmark_hits(empty, items), text_outliers.judge_texts(labelled),
        token_counts.count_tokens(empty, model), byte_bpe.encode_texts(empty, tokenizer),
        training_order.write_training_order(empty, tokenizer),
        personal_data.find_personal_data(empty, personal_data.learn_spans(empty)),
        rule_ensemble.score_quality(empty, rule_ensemble.learn_quality(empty, labelled)),
        byte_convnet.identify_languages(empty, byte_convnet.learn_languages(labelled)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
