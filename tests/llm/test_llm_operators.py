"""Each corpus operator against a plain version, a round trip or planted cases; all rows are made up here."""

import hashlib
import os
import random
import re
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnsentry.llm import (
    chat_format, components, licence_notices, near_vectors, private_spans, quality_model, repeated_passages,
    signature_forest, subword, template_leaks, url_rules,
)
from txnsentry.llm.words import slices

DOCS = "doc_id long, text string, score double, node string, other string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], subword.VOCABULARY)


def documents(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 0.5, "x", "y") for i, t in texts], DOCS)


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice("red green blue stone river cloud house tree bird fish walks runs sleeps sings".split()) + str(pick.randrange(40)) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (4, "word"), (None, "no id at all"), (5, "long " * 60_000), (6, "é\x00ß 漢字 \U0001f600")]


def test_slices_keep_all_rows():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 10, None, "b" * 50, "", "c" * 5] * 7})
    parts = list(slices([batch, batch.slice(0, 0)], limit=20))
    assert sum((p.column(0).to_pylist() for p in parts), []) == batch.column(0).to_pylist()
    assert len(parts) > 5


def test_url_rules(spark):
    urls = [(1, "https://a.B.org/x?y"), (2, "http://www.example.org/es/1"), (3, "http://example.org/en/17#t"), (4, "http://notexample.org/en/17"),
            (5, "http://x.com/de/"), (6, "http://x.com/fr"), (7, None), (8, "no url"), (9, "http://org"), (10, "x://EXAMPLE.org/en/2://y"), (10, "")]
    frame = spark.createDataFrame([(*u, "z") for u in urls], "page_id long, url string, rule string")
    got = {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_rules.filter_urls(frame, url_rules.PAGE_RULES).collect()}
    assert got == {
        (1, "a.b.org", "/x", "org/", "allow"), (2, "www.example.org", "/es/1", "example.org/es/", "block"),
        (3, "example.org", "/en/17", "example.org/en/1", "block"), (4, "notexample.org", "/en/17", "org/", "allow"),
        (5, "x.com", "/de/", "com/de/", "block"), (6, "x.com", "/fr", None, "allow"), (7, "", "", None, "allow"), (8, "", "", None, "allow"),
        (9, "org", "", None, "allow"), (10, "example.org", "/en/2://y", "org/", "allow"), (10, "", "", None, "allow")}


def test_rules_are_indexed_by_their_rarest_token():
    index = url_rules.index_rules(url_rules.PAGE_RULES, {"org": 9, "example": 1, "es": 3, "en": 4, "com": 9, "fr": 2, "de": 2})
    assert {t: [r.name for r in rules] for t, rules in index.items()} == {
        "org": ["org/"], "example": ["example.org/es/", "example.org/en/1"], "fr": ["com/fr/"], "de": ["com/de/"]}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<|", "|>", "\\", "<", "</s>", "[INST]", "[/INST]", "<<SYS>>", "end", "\n", "|", "user", "<|end|>\n"]), max_size=12))
def test_markup_in_texts_reads_back(parts):
    text = "".join(parts)
    escaped = re.sub(chat_format._CONTROL, r"\1\\", text)
    assert chat_format.read_piece(f"<|user|>\n{escaped}<|end|>\n") == ("user", text)
    assert "<|end|>" not in escaped and "[INST]" not in escaped and "</s>" not in escaped


def test_chats_in_several_layouts_give_the_same_turns(spark):
    # Made-up chat turns, some of which look like template markup.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<|end|>\n\\ fine"), ("user", None), ("assistant", "bye")]
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)] + [(None, 0, None, "x")], "conv_id long, turn long, role string, text string")
    nested = spark.createDataFrame([(1, [{"role": r, "content": t} for r, t in turns], 3)], "conv_id long, messages array<struct<role:string,content:string>>, tag int")
    named = spark.createDataFrame([(1, [{"from": {"user": "human", "assistant": "gpt"}[r], "value": t} for r, t in turns])], "conv_id long, conversations array<struct<from:string,value:string>>")
    text = "".join(f"{r}\n{t or ''}\n" for r, t in turns)
    loss = "".join(t for r, t in turns if r == "assistant")
    want = (4, hashlib.sha256(text.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    for chats in (rows, nested, named):
        got = {r.conv_id: tuple(r)[1:5] for r in chat_format.digest_chats(chat_format.format_chats(chats)).collect()}
        assert got[1] == want
    pair = spark.createDataFrame([(1, "ask", "tell")], "conv_id long, prompt string, response string")
    assert [r.piece for r in chat_format.format_chats(pair).orderBy("turn").collect()] == ["<|user|>\nask<|end|>\n", "<|assistant|>\ntell<|end|>\n"]
    with pytest.raises(ValueError, match="question"):
        chat_format.format_chats(pair.withColumnRenamed("prompt", "question"))
    assert chat_format.digest_chats(chat_format.format_chats(rows.limit(0))).count() == 0


def test_quality_separates_held_out_texts(spark):
    good = [(i, prose(i, 60)) for i in range(300)]
    bad = [(i, " ".join(w for w in prose(i, 12).split() for _ in range(6))) for i in range(300, 400)]
    docs = documents(spark, good + bad + [(900 + i, t) for i, (_, t) in enumerate(ODD)])
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 400, 2)], "doc_id long, quality int")
    scored = quality_model.score_quality(docs, quality_model.train_quality(docs, labels)).collect()
    odd = [r for r in scored if r.doc_id < 400 and r.doc_id % 2]
    assert np.mean([(r.quality_score >= quality_model.THRESHOLD) == (r.doc_id < 300) for r in odd]) > 0.97
    assert len(scored) == 408 and all(0 <= r.quality_score <= 1 for r in scored)
    blank = quality_model.train_quality(docs, labels.limit(0))
    assert {r.quality_score for r in quality_model.score_quality(docs.limit(3), blank).collect()} == {0.5}


@pytest.mark.parametrize("shard_mb", [near_vectors.SHARD_MB, 0.03])
def test_vectors_link_as_in_a_full_comparison(spark, shard_mb):
    pick = np.random.default_rng(1)
    base = pick.normal(size=(600, 16))
    near = base[:200] + pick.normal(size=(200, 16)) * 0.3
    hot = np.tile(base[5], (50, 1))
    vectors = np.vstack([base, near, hot])
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(vectors.tolist() + odd)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, node long, vector string")
    found = near_vectors.link_vectors(frame, shard_mb).collect()
    got = {r.vec_id: r for r in found}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    group = np.arange(len(vectors))
    while (least := np.where(links, group, len(vectors)).min(axis=1)).tolist() != group.tolist():
        group = least
    assert [got[i].n_links for i in range(850)] == (links.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(850)] == group.tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(850, 857))
    assert len(found) == len(rows)
    assert near_vectors.link_vectors(frame.limit(0), shard_mb).count() == 0


def test_licence_notices_among_ordinary_lines(spark):
    notices = {10: ("Licensed under the Apache License, Version 2.0.", "apache"), 11: ("Released under the MIT License.", "mit"), 12: ("Licensed under CC BY-NC 4.0.", "cc-by-nc")}
    texts = [(i, prose(i, 30) + "\n" + notices.get(i, ("the river was released under the bridge",))[0]) for i in range(60)]
    docs = documents(spark, texts + [(100 + i, t) for i, (_, t) in enumerate(ODD)])
    found = licence_notices.find_licences(docs, licence_notices.train_licences(docs)).collect()
    assert {(r.doc_id, r.paragraph, r.licence) for r in found} == {(i, 1, family) for i, (_, family) in notices.items()}


def test_licence_texts_and_notices_in_long_lines(spark):
    mit = ["Permission is hereby granted, free of charge, to any person obtaining a copy", "of this software and associated documentation files (the \"Software\"), to deal"]
    bsd = "Redistribution and use in source and binary forms, with or without modification,"
    apache = f"{prose(1, 350)} Licensed under the Apache License, Version 2.0. {prose(2, 350)}"
    found_in = {10: "\n".join(mit), 11: bsd, 12: apache}
    plain = "Permission to use the river was granted to any person with a copy of the map"
    docs = documents(spark, [(i, found_in.get(i, f"{plain}\n{prose(i, 90)}")) for i in range(60)])
    model = licence_notices.train_licences(docs)
    found = licence_notices.find_licences(docs, model).collect()
    assert {(r.doc_id, r.paragraph, r.licence) for r in found} == {(10, 0, "mit"), (10, 1, "mit"), (11, 0, "bsd"), (12, 0, "apache")}
    assert all("Apache License, Version 2.0" in r.notice and len(r.notice) < 300 for r in found if r.doc_id == 12)
    empty = docs.limit(0)
    assert licence_notices.find_licences(empty, licence_notices.train_licences(empty)).count() == 0


def test_leaks_with_other_numbers_and_names(spark):
    items = [(1, "Tom buys 3 apples and later Tom eats 2 of the green apples at his home"), (2, "what is it"), (3, "a train goes 30 km in 2 h how far then"), (4, None)]
    docs = documents(spark, [
        (1, "xx yy. tom buys 3 apples"), (2, "Some. Then Anna buys 5 apples and later Anna eats 4 of the green apples at his home. End"),
        (3, "Then Anna buys 5 apples and later Bob eats 5 of the green apples at his home. End"), (4, "so a TRAIN goes 50 miles, in 7 h how far then?"),
        (5, None), (6, ""), (None, items[0][1]), (7, "what is it"), (2, "a repeated id")])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in template_leaks.find_leaks(docs, benchmark).collect()} == {(2, 1), (4, 3)}
    assert sorted(r.doc_id or 0 for r in template_leaks.drop_leaks(docs, benchmark).collect()) == [0, 1, 3, 5, 6, 7]
    assert template_leaks.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert template_leaks.find_leaks(docs.limit(0), benchmark).count() == 0


def test_leaks_whose_sentences_open_with_another_name(spark):
    item = "Alice has 12 apples and buys 5 more at the market. Alice then gives 4 apples to Bob. How many apples are left?"
    docs = documents(spark, [(1, item.replace("Alice", "Carol")), (2, item.lower().replace("bob", "Bob")), (3, "Alice has 12 apples. How many apples are left?")])
    found = template_leaks.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.coverage for r in found} == {1: 1.0, 2: 1.0}


def test_leaks_of_half_an_item(spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    words = prose(5, 60).translate(letters).split()
    part = lambda n: f"{prose(6, 40)} {' '.join(words[10 : 10 + n])} {prose(7, 200)}".translate(letters)
    docs = documents(spark, [(1, part(35)), (2, part(25)), (3, part(15) + part(18)), (4, "x" * 200_000 + " " + " ".join(words))])
    found = template_leaks.find_leaks(docs, spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")).collect()
    assert {r.doc_id for r in found} == {1, 4}


def test_private_spans(spark):
    # Made-up personal data.
    secret = "9f8e7d6c5b4a39281706f5e4d3c2b1a0ff"
    text = f"mail a.b@x.example.com, ip 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111, call +1 (555) 010-9999. token = \"{secret}\" and 12 apples"
    row = private_spans.find_private(documents(spark, [(1, text), *ODD])).where("doc_id = 1 AND size(spans) > 0").first()
    assert [(s.kind, text[s.start : s.end]) for s in row.base] == [
        ("email", "a.b@x.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert [(s.kind, text[s.start : s.end]) for s in row.spans if s not in row.base] == [("secret", secret)]
    masked = private_spans.mask_private(documents(spark, [(1, text), *ODD])).collect()
    assert masked[0].text == "mail <email>, ip 10.0.0.256 or <ip>; card <card>, call <phone>. token = \"<secret>\" and 12 apples"
    assert [r.text for r in masked[1:]] == [t for _, t in ODD]


def test_private_spans_in_long_runs():
    # Made-up addresses, numbers and a made-up secret.
    field = private_spans.train_field()
    addresses = " ".join(f"10.0.{i}.25" for i in range(90))
    base, spans = private_spans.private_spans(addresses, field)
    assert len(base) == 90 and spans == base
    secret = "password=9f8e7d6c5b4a39281706f5e4d3c2b1a0ff"
    for n in range(26, 36):
        text = f"rows {' '.join(str(i % 9) for i in range(n))} {secret} (555) 010-9999"
        assert [(kind, text[a:b]) for a, kind, b in private_spans.private_spans(text, field)[1]] == [("secret", secret[9:]), ("phone", "(555) 010-9999")]
    for text in ("call 7 7 7", "iban DE89 3704 0044 0532 0130 00", "pages 12 14 16"):
        assert private_spans.private_spans(text, field)[1] == []


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


@settings(max_examples=500, deadline=None)
@given(st.text("0123456789aZ.@+- ()_\n", max_size=60))
def test_private_patterns_against_plain_searches(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    fits = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m[0].split(".")), "phone": lambda m: 9 <= len(digits(m)) <= 15,
            "card": lambda m: 12 <= len(digits(m)) <= 19 and private_spans.checks_out(digits(m))}
    want = [(m.start(), i, m.end()) for i, (kind, pattern) in enumerate(PLAIN.items()) for m in re.finditer(pattern, text) if fits[kind](m)]
    assert private_spans.pattern_spans(text) == [(a, list(PLAIN)[i], b) for a, i, b in sorted(want)]


def test_repeated_passages_against_all_windows(spark):
    shared = [prose(900 + i, 20) for i in range(3)]
    texts = [(i, " ".join([prose(i, i % 30), shared[i % 3], prose(i + 50, 9), *([shared[0]] if i % 4 == 0 else [])])) for i in range(40)]
    texts += [(i + 100 if i else None, t) for i, t in ODD]
    first, want = {}, {}
    words = [(i, (t or "").encode().split()) for i, t in texts]
    for i, own in words:
        for k in range(len(own) - 12 if i is not None else 0):
            first[tuple(own[k : k + 13])] = min(first.get(tuple(own[k : k + 13]), i), i)
    for i, own in words:
        gone = {n for k in range(len(own) - 12 if i is not None else 0) if first[tuple(own[k : k + 13])] < i for n in range(k, k + 13)}
        want[i] = len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode()
    rows = repeated_passages.remove_repeats(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == want
    assert all(sum(s.words for s in r.spans) == r.n_removed for r in rows)


def test_near_duplicates_against_all_pairs(spark):
    texts = []
    for i in range(60):
        words = prose(i // 6, 80).split()
        pick = random.Random(i)
        for _ in range(pick.choice((0, 1, 2, 4, 9))):
            words[pick.randrange(80)] = f"new{pick.randrange(999)}"
        texts.append((i, " ".join(words)))
    texts += [(i + 100 if i else None, t) for i, t in ODD]
    sets = {i: frozenset(zip(w, w[1:])) or frozenset(w) for i, t in texts if i is not None for w in [(t or "").lower().split()]}
    group = {i: i for i in sets}
    while True:
        new = {i: min(group[j] for j in sets if i == j or sets[i] & sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])) for i in sets}
        if new == group:
            break
        group = new
    rows = signature_forest.group_near_duplicates(documents(spark, texts), shingle=2).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == {i: (len(sets[i]), group[i]) for i in sets}
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)]
    assert signature_forest.group_near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicates_in_a_crowd_of_similar_texts(spark):
    # Forms with 87 common words and 13 of their own are 0.77 alike; each of the last 40 has one partner, at 0.802.
    form = [f"w{i}" for i in range(87)]
    texts = [(i, " ".join([*form, *(f"own{i}x{k}" for k in range(13))])) for i in range(1500)]
    partners = [(2000 + i, " ".join([*form, *(f"own{i}x{k}" for k in range(2)), *(f"new{i}x{k}" for k in range(11))])) for i in range(0, 1500, 38)]
    rows = signature_forest.group_near_duplicates(documents(spark, texts + partners), shingle=1).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - 2000 if i >= 2000 else i for i, _ in texts + partners}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(6, 40)]
    got = components.connected_components(spark.createDataFrame([*chain, *star, (3, 3), (200, 199), (None, 1)], "a long, b long")).collect()
    assert dict(map(tuple, got)) == {**{i: 100 for i in range(101, 161)}, **{i: 5 for i in range(6, 40)}, 200: 199}


def test_codes_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    library.no_truncation()
    library.no_padding()
    texts = [(i, t) for i, t in enumerate(["It's ΑΣ İstanbul ﬁ \x1c a\x85b", "<|endoftext|>Hi<|startoftext|><|ENDOFTEXT|>", "x" * 3000, "½ １２ e\u0301 😀\u200d", prose(1, 500), *(t for _, t in ODD)])]
    rows = subword.encode_texts(documents(spark, texts), VOCABULARY).collect()
    for row in rows:
        ids = library.encode(texts[row.doc_id][1] or "", add_special_tokens=False).ids
        assert row.ids == struct.pack(f"<{len(ids)}I", *ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert len(rows) == len(texts)


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    item = prose(77, 25)
    texts = [(i, prose(i, 60)) for i in range(40)] + [(40, prose(3, 60)), (41, f"{prose(41, 30)} {item} {prose(42, 30)}"), (42, f"{prose(43, 50)} a.b@x.example.com")]
    texts += [(i, " ".join(w for w in prose(i, 12).split() for _ in range(6))) for i in range(50, 80)]
    rows = [(i, t, "en", "s", len(t)) for i, t in texts]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 50)) for i, _ in texts if i % 3], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "decoded").collect()}
    assert set(kept) == {*range(40), 42}
    assert "example" not in kept[42] and spark.read.parquet(f"{tmp_path}/documents.parquet").where(F.col("doc_id") == 42).count() == 1
