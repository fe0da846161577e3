"""The text operators against plain versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kinroll.llm import (anchors, language, neardup, packing, personal, pieces, quality, suffixes, topk, toxicity)
from kinroll.llm.common import drawn
from kinroll.llm.exchange import deal, unpacked
from kinroll.session import checkpoint_root

DOCS = "doc_id long, text string, lang string, source string, part string, size int"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(("ba", "do", "ré", "mi", "su")) for _ in range(3)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: shared passages, copies, long and empty texts, missing values."""
    rng = random.Random(7)
    shared = sentence(rng, 70)
    rows = [(i, f"{sentence(rng, 30)} {shared} {sentence(rng, 20 + i)}", "xx", None) for i in range(1, 6)]
    rows += [(10, rows[0][1], None, "s"), (11, None, "xx", "s"), (12, "", None, None), (13, " \n ", "xx", "s"),
             (14, "a" * 5000, "xx", "s"), (15, "b" + "a" * 3000, "xx", "s"), (16, sentence(rng, 49), "xx", "s"),
             (None, shared, "xx", "s")]
    changed = rows[1][1].split()
    changed[3] = "other"
    rows.append((17, " ".join(changed), "xx", "s"))
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], DOCS)


def known(docs):
    return sorted((r["doc_id"], r["text"] or "") for r in docs.collect() if r["doc_id"] is not None)


def removed(units_of, docs, length=50):
    """Plain version of repeat removal: what is kept and how much goes, per document."""
    first, result = {}, {}
    for doc, text in known(docs):
        units = units_of(text)
        gone = [False] * len(units)
        for at in range(len(units) - length + 1):
            if first.setdefault(tuple(units[at:at + length]), doc) < doc:
                gone[at:at + length] = [True] * length
        result[doc] = (len(units), sum(gone), [u for u, g in zip(units, gone) if not g])
    return result


def test_repeated_passages_match_plain_version(docs, monkeypatch):
    monkeypatch.setattr("kinroll.llm.exchange.GROUP_BYTES", 2000)
    expected = removed(lambda t: t.encode().split(), docs)
    got = {r["doc_id"]: tuple(r)[1:] for r in anchors.repeated_passages(docs).collect()}
    assert got == {d: (n, g, hashlib.sha256(b" ".join(k)).hexdigest()) for d, (n, g, k) in expected.items()}
    assert sum(g for _, g, _ in got.values()) > 0


def test_repeated_strings_match_plain_version(docs, monkeypatch):
    monkeypatch.setattr("kinroll.llm.exchange.GROUP_BYTES", 2000)
    expected = removed(lambda t: list(t.encode()), docs)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in suffixes.repeated_strings(docs).collect()}
    assert got == {d: (n, g, hashlib.sha256(bytes(k)).hexdigest()) for d, (n, g, k) in expected.items()}
    assert suffixes.without_repeated_strings(docs).columns == docs.columns


def test_texts_are_compressed_before_they_are_shuffled(spark):
    rng = random.Random(9)
    texts = {i: sentence(rng, 400) for i in range(20)} | {20: ""}
    dealt = {r["doc_id"]: bytes(r["text"]) for r in deal(spark.createDataFrame([*texts.items()], "doc_id long, text string")).dealt.collect()}
    assert {i: unpacked(t).decode() for i, t in dealt.items()} == texts
    assert sum(map(len, dealt.values())) < sum(len(t.encode()) for t in texts.values()) / 2


def test_near_duplicates_group_copies_and_leave_others(docs):
    classes = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicate_classes(docs).collect()}
    assert classes == {d: {10: 1, 17: 2}.get(d, d) for d, _ in known(docs)}


def test_near_duplicates_are_found_among_texts_with_much_in_common(spark):
    # Invented texts: pairs at a similarity of 0.82, and at 0.72 like all the others.
    rng = random.Random(11)
    common, rows = sentence(rng, 404), []
    for first in range(0, 400, 2):
        own = f"{common} {sentence(rng, 30)}"
        rows += [(doc, f"{own} {sentence(rng, 47)}") for doc in (first, first + 1)]
    classes = neardup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in classes} == {doc: doc - doc % 2 for doc, _ in rows}


def test_empty_table(spark, docs):
    none = docs.limit(0)
    assert anchors.repeated_passages(none).count() == suffixes.repeated_strings(none).count() == 0
    assert neardup.near_duplicate_classes(none).count() == quality.quality_verdicts(none).count() == 0
    assert language.learn_languages(none) is None
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.learn_toxicity(none, labels).score("any text") == 0


def test_quality_counts(docs):
    rows = {r["doc_id"]: r for r in quality.quality_verdicts(docs).collect()}
    assert rows[11]["n_words"] == 0 and rows[11]["base_failed"] and not rows[11]["kept"]
    assert rows[1]["kept"] and rows[1]["n_words"] == 121
    assert quality.measure("a b c\na b c\n\n#x") == (7, 8, 1, 3, 1, 6)


def test_quality_limits_follow_each_source_and_are_the_same_on_every_run(spark):
    # Invented signals: one source has longer words than the other; a third has few documents.
    rng = random.Random(8)
    usual = {"short": 4.0, "long": 9.0, "few": 9.0}
    rows = [(source, usual[source] + rng.random(), 0.0, 0.0, rng.random() / 50, False)
            for source, n in (("short", 3000), ("long", 3000), ("few", 20)) for _ in range(n)]
    signals = spark.createDataFrame(rows, "source string, word_length double, symbol_share double, dup_line_share double,"
                                          " repeat_share double, base_failed boolean").selectExpr("'xx' AS lang", "*")
    limits = {r["fence_source"]: r["fence_word_length"] for r in quality.fences(signals).collect()}
    assert limits == {r["fence_source"]: r["fence_word_length"] for r in quality.fences(signals.repartition(7)).collect()}
    for source in ("short", "long"):
        values = np.quantile([r[1] for r in rows if r[0] == source], (0.25, 0.75))
        assert abs(limits[source] - values[1] - 4 * (values[1] - values[0])) < 1.0
    # A small source is judged mostly by its language, where both kinds of words are usual.
    assert limits["few"] > limits["long"]


def test_toxicity_learns_words_from_document_labels(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, 40) + (". grumph you. " if i % 4 == 0 else ". ") + sentence(rng, 9), int(i % 4 == 0))
            for i in range(200)] + [(900, None, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert model.score("what a grumph. fine") > 0.5 and model.score("all is fine") == 0 == model.score("")
    assert [s[:2] for s in model.sentence_scores("fine. a grumph. fine")] == [(5, 14)]


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    words = {"en": ("the", "and", "house", "with"), "de": ("der", "und", "haus", "mit"), "fr": ("le", "et", "maison", "avec")}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(30)), lang) for i, lang in enumerate(list(words) * 30)]
    table = spark.createDataFrame(rows + [(900, None, "en"), (901, "123 !", "en")], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(table, language.learn_languages(table)).collect()}
    assert all(found[i] == lang for i, _, lang in rows) and found[900] == found[901] == "und"


def test_personal_data_patterns_and_linked_mentions():
    # All addresses and numbers here are made up for the test.
    text = "x..a@b.co @q +1 (555) 010-9999 or 15550109999; 4111 1111 1111 1111 at 10.0.0.1 or 999.1.1.1"
    model = personal.fit_skip_chain([text.replace(" or 15550109999", "")] * 20)
    base, every = personal.find_personal_data([text, "", "7" * 3000], model)
    kinds = [personal.KINDS[k] for _, k, _ in base[0]]
    assert kinds == ["email", "phone", "card", "ip"] and base[1:] == [[], []]
    assert [text[s:e] for s, k, e in every[0] if (s, k, e) not in base[0]] == ["15550109999"]
    plain = [m.span() for m in personal.EMAIL.finditer(text)]
    assert plain == personal.emails(text)


def test_personal_data_in_another_form_is_linked():
    # All addresses and numbers here are made up for the test.
    learned = ["+1 555 010 9999 and order 20240101-77", "jo@ex.org, 4111 1111 1111 1111"] * 20
    model = personal.fit_skip_chain(learned)

    def added(text):
        (base,), (every,) = personal.find_personal_data([text], model)
        return [(personal.KINDS[k], text[s:e]) for s, k, e in every if (s, k, e) not in base]

    assert added("+1 555 010 9999, later 555-010-9999") == [("phone", "555-010-9999")]
    assert added("020 7946 0999 is +44 20 7946 0999") == [("phone", "020 7946 0999")]
    assert added("Jo.B@ex.org or jo.b (at) ex (dot) org or jo.b@ex") == [
        ("email", "jo.b (at) ex (dot) org"), ("email", "jo.b@ex")]
    assert added("order 20240101-77, root@host") == []
    assert personal.mentions(["call 555-010-9999"], [[]]).span == [(5, 17)]


def test_top_k_matches_full_search(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(120)]
    rows += [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (202, [float("nan")] * 6), (203, rows[0][1])]
    vectors = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    held = {r["vec_id"]: np.array(r["terms"]) for r in vectors.collect()}
    expected = {(q, n + 1, v, -s) for q in held if q % 50 == 0 for n, (s, v) in enumerate(
        sorted((-int(held[q] @ x), v) for v, x in held.items() if v != q)[:5])}
    assert {tuple(r) for r in topk.top_k(vectors, vectors.where("vec_id % 50 = 0")).collect()} == expected


def test_top_k_sends_no_queries_through_the_driver(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_VECTORS", 8)
    monkeypatch.setattr(topk, "SCORES", 100)
    rng = np.random.default_rng(2)
    held = {i: rng.integers(-9, 9, size=3 + i % 7 // 6) for i in range(400)}
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in held.items()], "vec_id long, terms array<long>")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        found = topk.top_k(vectors, vectors.where("vec_id % 10 = 0"))
        rows = {tuple(r) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert rows == {(q, n + 1, v, -s) for q in held if q % 10 == 0 for n, (s, v) in enumerate(sorted(
        (-int(held[q] @ x), v) for v, x in held.items() if v != q and len(x) == len(held[q]))[:5])}
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_pipeline_drops_only_duplicates_and_emptied_texts(spark):
    # Invented texts; some have no id or share one.
    rng = random.Random(4)
    one, two, three = (sentence(rng, 60) for _ in range(3))
    rows = [(1, one), (1, two), (2, one), (None, three), (None, three), (3, None), (4, " "), (5, one[7:200])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert {tuple(r) for r in kept.collect()} == {*rows} - {rows[0]} and kept.count() == 6
    cut = corpus_pipeline.cut_repeats(spark, kept, "").collect()
    assert {tuple(r) for r in cut} == {(1, two), (2, one), (None, three), (3, ""), (4, " ")}


def test_pipeline_leaves_no_intermediate_tables_behind(spark, docs):
    folder = Path(checkpoint_root(spark).removeprefix("file:")) / "kinroll"
    before = set(folder.glob("*"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {p.name.rsplit("-", 1)[0] for p in set(folder.glob("*")) - before} == {"repeated_ids", "kept_ids"}
    assert kept.count() == docs.count() - 2


def test_pipeline_stages_leave_other_columns_alone(spark, tmp_path):
    # Invented texts, in a table whose columns are named like those that the stages add.
    names = ("key", "blank", "given_id", "shared_id", "__part", "given", "again", "repeated", "a.b")
    rng = random.Random(6)
    shared = sentence(rng, 60)
    rows = [(i, f"{sentence(rng, 30)} {shared}. {'you grumph' if i % 4 == 0 else 'fine'}. call +1 555 010 99{i}") for i in range(10, 50)]
    rows += [(None, sentence(rng, 40)), (11, rows[1][1]), (60, None)]
    schema = "doc_id long, text string, n_chars int, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame([(i, t, len(t or ""), *[f"{n}{i}" for n in names]) for i, t in rows], schema)
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(10, 50)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == schema.replace("`", "").replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
        docs = spark.createDataFrame(docs.collect(), schema)
    left = docs.collect()
    assert {r["doc_id"] for r in left} == {i for i, _ in rows if i is None or i % 4 or i == 60}
    assert all(r[n] == f"{n}{r['doc_id']}" for r in left for n in names)
    assert all("555" not in (r["text"] or "") and r["n_chars"] == len(r["text"] or "") for r in left)
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    assert len({r["doc_id"] for r in packed}) == len(left)


def test_samples_of_very_large_tables_are_not_empty(spark):
    share = spark.range(100_000).withColumnRenamed("id", "doc_id")
    assert 250 < share.where(drawn(400 / 1e5)).count() < 550
    # Of 10 billion documents, 400 are wanted: the bound stays above zero.
    assert int((1 << 62) * 400 / 1e10) > 0 and share.where(drawn(1e-12)).count() == 0


def test_packing_keeps_every_id_once(docs):
    definition = packing.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    rows = packing.pack_documents(docs, definition, 64).collect()
    for doc, text in known(docs):
        own = sorted((r["start"], r["length"]) for r in rows if r["doc_id"] == doc)
        assert [s for s, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) == len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
    for sequence in {r["sequence_id"] for r in rows}:
        held = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 64


def test_remembered_words_encode_like_the_tokenizer():
    encoder = packing.word_encoder(packing.tokenizer_definition())
    for text in ("Don't STOP", "a<|endoftext|>b", "İ ΑΣ ½ ² ß", "x\x85y\xa0z", "é 中文", "\x1c1234.5"):
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_round_trip(docs):
    model = pieces.piece_model()
    decoded = {r["doc_id"]: r["text"] for r in pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect()}
    assert decoded == dict(known(docs))
    codec = pieces.piece_codec(model)
    for text in ("  a  b ", "▁a\n\tb", "中文\x00", "x" * 300):
        assert codec.decode(np.frombuffer(codec.encode([text])[0], "<i4").tolist()) == text
