"""The text operators on small tables: against brute force, exact round trips and held-out rows.

All texts, tokens and tool calls are made up for the tests.
"""

import glob
import json
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from skewaudit.llm import decontamination, fingerprints, language_id, line_links, near_duplicates, packing, quality, secret_scan, sharding, token_files, tokens, tool_calls
from skewaudit.llm.components import connected_components
from skewaudit.llm.storage import filesystem, settled, stored
from skewaudit.llm.tokens import tokenizer_path
from skewaudit.session import state_folder

DOCS = "doc_id long, text string"
ODD = [(None, "a row without an id"), (1, None), (2, ""), (3, "  \n\t "), (4, "word"), (4, "word"), (5, "é ü <|endoftext|> don't  stop　 ñ€, x"), (6, "x" * 5000)]


def prose(seed: int, n: int, words: str = "river stone light under morning carry little green house travel winter paper") -> list[str]:
    return random.Random(seed).choices(words.split(), k=n)


@pytest.fixture(scope="module")
def copies(spark):
    """Texts with exact copies, slightly and heavily edited copies, and odd rows."""
    rows = list(ODD)
    for base in range(6):
        words = [f"{w}{random.Random(base * 1000 + k).randrange(60)}" for k, w in enumerate(prose(base, 120))]
        for copy in range(8):
            edited = list(words)
            for place in random.Random(base * 50 + copy).sample(range(120), copy):
                edited[place] = f"changed{copy}"
            rows.append((100 + 10 * base + copy, " ".join(edited)))
    return spark.createDataFrame(rows, DOCS)


def test_near_duplicates_match_brute_force(copies):
    sets = {}
    for row in copies.where("doc_id is not null").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())
        sets[row.doc_id] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] | sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    found = near_duplicates.near_duplicates(copies, width=3, percent=85).collect()
    assert len(found) == copies.count()
    assert {row.doc_id: row.component_id for row in found if row.doc_id is not None} == group
    assert {row.doc_id: row.n_shingles for row in found if row.doc_id is not None} == {doc: len(s) for doc, s in sets.items()}
    assert [(row.component_id, row.kept) for row in found if row.doc_id is None] == [(None, True)]


def test_documents_apart_from_their_family_are_still_linked():
    import pandas as pd

    block = pd.DataFrame({"apart": [True, False, False], "part": [5, 5, 9], "size": [4, 4, 4], "shingles": [np.arange(4), np.arange(4), np.array([0, 1, 2, 3])]})
    assert near_duplicates._links_in_block(block, 80).to_numpy().tolist() == [[5, 9]]


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 70).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(edges).select("component").distinct().collect()[0][0] == 1


def test_token_files_give_back_every_id(spark, copies, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = sorted(copies.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))
    ids = [np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4") for row in rows]
    manifest = token_files.write_token_files(copies, tokenizer_path(), str(tmp_path))
    found = token_files.read_digests(manifest).orderBy("start").collect()
    assert [row.doc_id for row in found] == [row.doc_id for row in rows]
    assert sorted(row.ids_crc32 for row in found) == sorted(zlib.crc32(i.tobytes()) for i in ids)
    assert [row.start for row in found] == np.cumsum([0, *(row.n_tokens for row in found)])[:-1].tolist()
    for part in manifest.collect():
        files, path = filesystem(part.file)
        with files.open_input_file(path) as source:
            reader = token_files.TokenFile(source)
            for doc_id in {d for d in reader.doc_ids.tolist() if d >= 0}:
                expected = [i.tolist() for row, i in zip(rows, ids) if row.doc_id == doc_id]
                assert sorted(x.tolist() for x in reader.read(doc_id)) == sorted(expected)
            assert reader.read(999_999) == []


@pytest.mark.parametrize("plain", [False, True])
def test_segments_give_the_ids_of_whole_texts(monkeypatch, plain):
    # Made-up texts of characters that tokenizers treat in different ways; a small memory turns over often.
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    monkeypatch.setattr(tokens, "CHUNK_CHARS", 500)
    parts = ["a", "Z", "\u00e9", " ", "  ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", "\u200b", "\u3000", ",", "'s", "9", "\u6f22", "\U0001f389", "<|endoftext|>", "$", "the ", " of"]
    pick = random.Random(3)
    texts = ["".join(pick.choices(parts, k=pick.randrange(40))) for _ in range(3000)]
    encoder = tokens.Encoder(tokenizer_path(), plain=plain)
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert list(encoder.encode(texts)) == [np.array([*e.ids, 0], dtype="<u4").tobytes() for e in whole]


def test_words_are_encoded_once_whatever_marks_surround_them():
    # Made-up texts: the same words between many marks.
    words, marks = [f"w{chr(97 + k)}" for k in range(20)], [", ", "\n", ") ", "* ", "-", " (", "\u00e9. ", "\u00d7", "'s ", "'", " \n", "\n\n", "<|endoftext|>"]
    texts = [mark.join(random.Random(k).sample(words, 20)) for k in range(50) for mark in marks[:4]]
    encoder = tokens.Encoder(tokenizer_path())
    found = list(encoder.encode(texts))
    assert len(encoder.known) < 3 * len(words)
    texts += [mark.join(words) for mark in marks]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [*found, *encoder.encode(texts[len(found) :])] == [np.array([*e.ids, 0], dtype="<u4").tobytes() for e in whole]
    assert tokens.shared_encoder(tokenizer_path()) is tokens.shared_encoder(tokenizer_path())


def test_sequences_hold_every_id_once_with_little_padding(copies):
    pieces = packing.pack(copies, tokenizer_path(), capacity=256).toPandas()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == np.cumsum([0, *sequence.length])[:-1].tolist() and sequence.length.sum() <= 256
    assert (pieces.ids.str.len() == 4 * pieces.length).all()
    spread = pieces.where(pieces.doc_id >= 100).dropna().sort_values("start").groupby("doc_id")
    assert all(p.length.sum() == p.doc_tokens.iloc[0] and p.start.tolist() == np.cumsum([0, *p.length])[:-1].tolist() for _, p in spread)


def test_patterns_use_each_rest_once():
    draw = random.Random(3)
    for histogram in ({size: draw.randrange(1, 400) for size in range(1, 64)}, {7: 1}, {64: 3, 1: 2}, {}):
        patterns, used = packing.plan_patterns(histogram, 64), dict.fromkeys(histogram, 0)
        for pattern, count in patterns:
            assert sum(size * times for size, times in pattern) <= 64
            for size, times in pattern:
                used[size] += times * count
        assert used == histogram


def test_patterns_come_close_to_the_fewest_sequences():
    histogram = dict.fromkeys(range(1, 64), 300)  # sizes n and 64 - n fill a sequence together
    patterns = packing.plan_patterns(histogram, 64)
    assert sum(s * n for s, n in histogram.items()) / 64 / sum(count for _, count in patterns) > 0.99


def test_passages_match_brute_force(spark):
    items = [(1, " ".join(prose(1, 30))), (2, "Short: three words"), (3, None), (4, "...")]
    texts = ["start " + " ".join(prose(1, 30)[4:19]).upper() + " end", "it has short THREE words; twice: short, three, words", "nothing here", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, texts[1])], DOCS)
    bench = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    for row, text in zip(decontamination.find_passages(docs, bench).orderBy(F.col("doc_id").asc_nulls_last()).collect(), [*texts, texts[1]]):
        words, hit, names = split(text), set(), set()
        for item, passage in items:
            own = split(passage)
            size = min(10, len(own))
            for window in {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} - {()}:
                for at in range(len(words) - size + 1):
                    if tuple(words[at : at + size]) == window:
                        hit.update(range(at, at + size))
                        names.add(str(item))
        assert row.n_words == len(words) and row.item_ids == sorted(names)
        assert {k for span in row.spans for k in range(span.at, span.end)} == hit
    cut = {row.doc_id: row.text for row in decontamination.cut_passages(docs.where("doc_id is not null"), bench).collect()}
    assert cut == {0: "start end", 1: "it has twice: ", 2: "nothing here", 3: None, 4: ""}
    assert {row.doc_id for row in decontamination.remove_contaminated(docs, bench).collect()} == {2, 3, 4}


def test_sketches_estimate_containment_and_merge(spark):
    long = [f"w{k}" for k in range(4000)]
    texts = [" ".join(long), " ".join(long[:800]), " ".join(f"v{k}" for k in range(900)), "too short", None, ""]
    made = fingerprints.with_sketch(spark.createDataFrame(list(enumerate(texts)), DOCS), "text", "sketch").orderBy("doc_id")
    sketch = [row.sketch for row in made.collect()]
    assert set(sketch[1]) - set(sketch[0]) == set() and not set(sketch[2]) & set(sketch[0])
    assert 350 < len(sketch[0]) < 650 and len(sketch[3]) == 1 and sketch[4] == sketch[5] == []
    pair = made.where("doc_id < 2").groupBy().pivot("doc_id", [0, 1]).agg(F.first("sketch"))
    values = pair.select(fingerprints.containment(F.col("0"), F.col("1")), fingerprints.merged(F.col("0"), F.col("1"))).first()
    assert values[0] == 1.0 and values[1] == sketch[0]


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(k, f"text {k % 40}") for k in range(200)] + [(200 + k, "hot") for k in range(150)] + [(400 + k, f"alone {k}") for k in range(101)] + ODD
    dealt = sharding.shard(spark.createDataFrame(rows, DOCS), 8).toPandas()
    sizes = dealt.groupby("shard").size()
    assert len(dealt) == len(rows) and len(sizes) == 8 and sizes.max() - sizes.min() <= 1
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in dealt.groupby("shard"))
    assert (dealt[dealt.doc_id.between(7, 199)].groupby("text_crc32").shard.nunique() == 1).all()


def test_only_groups_larger_than_a_shard_are_split(spark):
    copies = {"half": 50, "most": 90, "more": 230, "few": 3, "pair": 2}
    texts = [text for text, n in copies.items() for _ in range(n)] + [f"alone {k}" for k in range(425)]
    dealt = sharding.shard(spark.createDataFrame(list(enumerate(texts)), DOCS), 8).toPandas()
    assert sorted(dealt.doc_id) == list(range(800)) and (dealt.groupby("shard").size() == 100).all()
    pieces = {text: sorted(dealt[dealt.text_crc32 == zlib.crc32(text.encode())].groupby("shard").size()) for text in copies}
    assert pieces == {"half": [50], "most": [90], "more": [30, 100, 100], "few": [3], "pair": [2]}


def test_linked_documents_move_together_and_shards_stay_even(spark):
    # 120 rings of five documents, a hub with many neighbours, documents without links, and links that lead nowhere.
    rings = [(5 * ring + k, 5 * ring + (k + 1) % 5) for ring in range(120) for k in range(5)]
    hub = [(600, 601 + k) for k in range(100)]
    rows = [(k, f"text {k}") for k in range(1600)] + [(2000 + k, "copy") for k in range(40)] + ODD
    docs = spark.createDataFrame(rows, DOCS)
    links = spark.createDataFrame([*rings, *rings[:9], *hub, (2000, 1), (None, 3), (7, None), (8, 8), (9, 999_999)], "a long, b long")

    def cut(dealt):
        shard = dict(zip(dealt.doc_id, dealt.shard))
        return sum(shard[a] != shard[b] for a, b in rings + hub)

    hashed, dealt = sharding.shard(docs, 8).toPandas(), sharding.shard(docs, 8, links).toPandas()
    sizes = dealt.groupby("shard").size()
    assert sorted(dealt.text_crc32) == sorted(hashed.text_crc32) and len(sizes) == 8 and sizes.max() - sizes.min() <= 1
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in dealt.groupby("shard"))
    assert dealt[dealt.doc_id >= 2000].shard.nunique() == 1
    assert cut(hashed) > 550 and cut(dealt) < 0.4 * cut(hashed)
    assert sharding.shard(docs, 1, links).count() == len(rows)


def test_documents_with_a_common_line_are_linked_over_few_steps(spark):
    line, other = "a line " * 20, "another " * 20
    rows = [(k, f"start {k}\n{line}\n{line}") for k in range(300)] + [(300, line + "x"), (301, other), (302, f"{other}\nshort"), (303, "short"), (302, f"{other}\nshort"), *ODD[:4]]
    found = [tuple(row) for row in line_links.shared_lines(spark.createDataFrame(rows, DOCS)).collect()]
    group = {k: k for k in range(304)}
    for a, b in found:
        group = {k: group[b] if g == group[a] else g for k, g in group.items()}
    assert len({group[k] for k in range(300)}) == 1 and group[301] == group[302] and len(set(group.values())) == 4
    assert len(found) <= 302


def test_languages_of_held_out_texts(spark):
    words = {"aa": "kilo mara tine sopa luri bena", "bb": "schrank pfund zwolf kraft sturz", "cc": "vuoi oeuf eaux lieu nuage"}
    rows = [(k, " ".join(prose(k, 40, w)), lang) for lang, w in words.items() for k in range(60)]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(train)
    new = spark.createDataFrame([(k, " ".join(prose(900 + k, 12, w))) for k, w in enumerate(words.values())] + [(7, None), (8, "12 34"), (9, "qxjq wqxz " * 40)], DOCS)
    found = {row.doc_id: row for row in language_id.identify(new, model).collect()}
    assert [found[k].lang_pred for k in (0, 1, 2, 7, 8)] == ["aa", "bb", "cc", "und", "und"]
    assert [found[k].fits for k in (0, 1, 2, 7, 8, 9)] == [True] * 3 + [False] * 3
    assert {row.lang for row in language_id.keep_identified(train.withColumn("lang", F.lit("?")), model).collect()} == set(words)


def test_labelled_gibberish_is_dropped_from_its_own_table(spark):
    # Made-up texts; the gibberish claims to be in one of the languages.
    words = {"aa": "kilo mara tine sopa luri bena", "bb": "schrank pfund zwolf kraft sturz"}
    clean = [(k, " ".join(prose(k, 40, w)), lang) for lang, w in words.items() for k in range(150)]
    rubbish = [(1000 + k, "".join(random.Random(k).choices("abcdefghijklmnopqrstuvwxyz ", k=200)), "aa") for k in range(15)]
    docs = spark.createDataFrame(clean + rubbish, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((row.doc_id, row.text, row.lang) for row in kept) == sorted(clean)


def test_copies_of_one_text_do_not_set_what_fits(spark):
    clean = [(k, " ".join(prose(k, 40)), "aa") for k in range(100)]
    docs = spark.createDataFrame(clean + [(1000 + k, " ".join(prose(7, 40)), "aa") for k in range(900)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 1000


def test_texts_without_labels_or_in_a_rare_language_stay(spark):
    common = [(k, " ".join(prose(k, 40)), "aa") for k in range(200)]
    docs = spark.createDataFrame([*common, (900, "schrank pfund zwolf kraft sturz", "bb"), (901, None, "bb")], "doc_id long, text string, lang string")
    kept = {row.doc_id: row.lang for row in language_id.keep_explained(docs).collect()}
    assert kept == {k: "aa" for k in range(200)} | {900: "bb"}
    assert language_id.keep_explained(docs.withColumn("lang", F.lit(None).cast("string"))).count() == 202


def test_every_text_counts_for_its_language(spark):
    # Made-up strings of letters, most of whose sequences no other text has.
    texts = ["".join(random.Random(k).choices("abcdefghijklmnopqrstuvwxyz", k=60)) for k in range(80)]
    model = language_id.train(spark.createDataFrame([(text, "aa") for text in texts], "text string, lang string"))
    assert set(language_id.letter_sequences(texts)[0].tolist()) == set(model.grams[-1].tolist())


def test_every_finding_counts_for_the_forest(spark):
    features = [(F.col("id") % (k + 2)).cast("double").alias(name) for k, name in enumerate(secret_scan.FEATURES)]
    findings = spark.range(40_000).select(F.col("id").alias("row"), F.col("id").cast("string").alias("candidate"), *features, (F.col("id") % 2).cast("double").alias("label"))
    forest = secret_scan.train(findings, trees=2, depth=1).stages[-1]
    # Each tree draws as many findings as there are, give or take a few hundred.
    assert all(abs(tree._call_java("rootNode").impurityStats().count() - 40_000) < 2000 for tree in forest.trees)


def test_emoji_are_no_letters():
    assert not language_id.letter_sequences(["\U0001f389\U0001f600 \U000e0041"])[0].any() and language_id.letter_sequences(["\U00020000"])[0].any()


def test_bands_find_what_is_just_similar_enough():
    assert near_duplicates.bands_for(85) == (28, 6)
    for percent in (1, 30, 50, 80, 95, 100):
        bands, size = near_duplicates.bands_for(percent)
        assert (1 - min(percent, 99) ** size / 100**size) ** bands <= 2e-6


def test_the_pipeline_keeps_one_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "one two", "x")] * 3 + [(2, "one two", "x"), (3, None, "x"), (4, "three", "x")], "doc_id long, text string, kept string")
    assert sorted(row.doc_id for row in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()) == [1, 3, 4]


def test_pipeline_stages_hand_texts_to_python_in_small_batches(spark, monkeypatch):
    def sizes(docs):
        return docs.mapInArrow(lambda batches: (batch.slice(0, 1).set_column(0, "doc_id", pa.array([batch.num_rows])) for batch in batches), docs.schema)

    monkeypatch.setattr(language_id, "keep_explained", sizes)
    usual = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    docs = spark.range(2500).coalesce(1).selectExpr("id doc_id", "'some text' text")
    found = dict(corpus_pipeline.STAGES)["language"](spark, docs, "").collect()
    assert sorted(row.doc_id for row in found) == [500, 1000, 1000]
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == usual


def tables_left(spark) -> dict[str, list[str]]:
    """The stored tables and their columns."""
    folders = glob.glob(f"{state_folder(spark, 'work').removeprefix('file:')}/*")
    return {folder: spark.read.parquet(folder).columns for folder in folders if glob.glob(f"{folder}/*.parquet")}


def test_a_settled_table_outlives_those_on_the_way(spark):
    before = set(tables_left(spark))

    def make():
        inner = settled(lambda: stored(stored(spark.range(5), "one").where("id > 1"), "two"), "inner")
        return inner.where("id > 2")

    assert sorted(row.id for row in settled(make, "result").collect()) == [3, 4]
    assert len(set(tables_left(spark)) - before) == 1


def test_pipeline_stages_leave_no_copies_of_the_texts(spark, tmp_path):
    spark.createDataFrame([(1, " ".join(prose(1, 30)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(k, " ".join(prose(k, 40)), "aa", 0) for k in (1, 2, 3, 4)] + [(5, " ".join(prose(2, 40)), "aa", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    before = set(tables_left(spark))
    for name in ("near duplicates", "benchmark passages", "secrets"):
        docs = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    # Document 5 is a copy of 2, and document 1 begins with the passage.
    assert sorted((row.doc_id, row.text) for row in docs.collect()) == [(k, text) for k, text, *_ in rows[1:4]]
    assert not [folder for folder, columns in tables_left(spark).items() if folder not in before and "text" in columns]


def test_quality_of_held_out_rows():
    draw = random.Random(5)
    good = [" ".join(prose(k, draw.randrange(5, 200))).capitalize() + "." for k in range(150)]
    bad = [" ".join(prose(k, 4) * draw.randrange(5, 40)) + "!!" for k in range(150)]
    x, y = quality.statistics(good + bad + [""]), np.array([1.0] * 150 + [0.0] * 150 + [0.0])
    model = quality.BoostedTrees.fit(x[::2], y[::2], trees=40)
    assert ((model.predict(x[1::2]) > 0.5) == y[1::2]).mean() > 0.97


def test_secrets_are_told_from_other_long_strings(spark):
    draw = random.Random(9)
    code = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    rows = [(k, f'some words token = "{code()}" and more') for k in range(40)] + [(100 + k, f"the morningtravelwinterpaper{k} commit {code()} of it") for k in range(40)]
    docs = spark.createDataFrame([*rows, *ODD, (900, 'My API_KEY: "' + code() + '".')], DOCS)
    words = spark.createDataFrame([(w,) for w in [*prose(1, 200), None]], "word string")
    found = {row.doc_id: row for row in secret_scan.find_secrets(docs, words).collect()}
    assert {doc for doc, row in found.items() if row.secrets} == {*range(7, 40), 900} | {k for k in range(7) if found[k].secrets}
    masked = {row.doc_id: row.text for row in secret_scan.mask_secrets(docs.where("doc_id > 6"), words).collect()}
    assert masked[20] == 'some words token = "[secret]" and more' and masked[120] == dict(rows)[120]


def test_short_secrets_and_those_with_punctuation_are_masked(spark):
    # All tokens and passwords are made up for the test.
    draw = random.Random(9)
    code = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    rows = [(k, f'some words token = "{code()}" and more') for k in range(40)] + [(100 + k, f"the morningtravelwinterpaper{k} commit {code()} of it") for k in range(40)]
    texts = {
        'password = "Tr0ub4dor&3" and more': 'password = "[secret]" and more', "DB_PASSWORD=hq7!x, then hq7!xy": "DB_PASSWORD=[secret], then hq7!xy",
        'password_for_the_production_database = "a&b3!"': 'password_for_the_production_database = "[secret]"', "{'pwd': 'zK4 $v(9 tq'}": "{'pwd': '[secret]'}", "the key: morning light": "the key: morning light", "an author: Xq7z5": "an author: Xq7z5",
    }
    words = spark.createDataFrame([(w,) for w in prose(1, 200)], "word string")
    for others in (rows, []):
        docs = spark.createDataFrame([*others, *((900 + k, text) for k, text in enumerate(texts))], DOCS).withColumn("secrets", F.lit("of the documents"))
        masked = {row.doc_id: row.text for row in secret_scan.mask_secrets(docs, words).collect()}
        assert [masked[900 + k] for k in range(len(texts))] == list(texts.values())


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, 1, "a", "search", '{"query":"x","limit":2}'), (1, 3, "b", "search", '{"limit": "2", "query":"$result:a"}'), (1, 5, "c", "search", "not json"),
        (2, 1, "a", "other", "{}"), (2, 2, "p", "search", '{"query":"$result:q"}'), (2, 3, "q", "search", '{"query":"$result:p"}'), (None, 1, "a", "search", "{}"),
        (3, 1, "a", "search", '{"extra":{"b":1,"a":2}}'),
    ]
    results = [(1, 2, "a", 'found "it"'), (1, 9, "a", "again"), (3, 0, "a", "too early")]
    schemas = [("search", "query", "string", True), ("search", "limit", "integer", False)]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame(schemas, "tool string, parameter string, type string, required boolean"),
    )
    found = {(row.conv_id, row.call_id): row for row in linked.collect()}
    assert {key: row.step for key, row in found.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 0, (2, "a"): 0, (2, "p"): None, (2, "q"): None, (3, "a"): 0}
    assert found[1, "a"].record == '{"arguments":{"limit":2,"query":"x"},"id":"a","result":"found \\"it\\"","tool":"search"}'
    assert found[1, "b"].faults == ["wrong type: limit"] and found[1, "c"].faults == ["arguments are not an object"]
    assert found[2, "a"].faults == ["unknown tool"] and found[3, "a"].faults == ["missing: query", "unknown: extra"]
    assert json.loads(found[3, "a"].record)["result"] is None


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    words = spark.createDataFrame([], "word string")
    model = language_id.train(docs.withColumn("lang", F.lit("aa")))
    measured = quality.document_statistics(docs)
    scores = quality.score(measured, quality.train(measured, spark.createDataFrame([], "doc_id long, quality int")))
    for result in (
        near_duplicates.near_duplicates(docs), packing.pack(docs, tokenizer_path()), token_files.read_digests(token_files.write_token_files(docs, tokenizer_path())),
        decontamination.find_passages(docs, items), sharding.shard(docs), language_id.identify(docs, model), scores, secret_scan.find_secrets(docs, words),
    ):
        assert result.collect() == []
