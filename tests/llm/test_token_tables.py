"""Phrases, token files and token links against plain versions; all rows are made up here."""

import os
import random
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txnsentry.llm import byte_codes, packed_ids, phrases, token_links
from txnsentry.llm.subword import byte_symbols

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], packed_ids.VOCABULARY)
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], token_links.PIECE_VOCABULARY)
ODD = [None, "", " \n\t ", "word", "word", "  two  spaces ", "é\x00ß 漢字 \U0001f600‍", "▁mark and text", "a<|endoftext|> b", "x\x1c y\x85 z\xa0w",
       "it's,well. DON'T!", "long " * 60_000, "y" * 5000, "\r\n a\tb", "ﬁ ½ １２ é"]


def documents(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i, t, ("en", "de", None)[i % 3], i, "x", b"y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, place long, phrase string, words binary")


@pytest.mark.parametrize("plain", [False, True])
def test_codes_equal_the_library(plain):
    library = Tokenizer.from_file(BYTE_FILE)
    library.encode_special_tokens = plain
    pick = random.Random(3)
    texts = ODD + ["".join(pick.choice([" ", "  ", "\n", " a", "b", "'s", "1", "é", "<|endoftext|>", ".", "\x1c", "　"]) for _ in range(pick.randrange(30))) for _ in range(500)]
    coder = byte_codes.TextCoder(BYTE_FILE, plain)
    assert [coder.encode(t).tolist() for t in texts] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_256), st.integers(0, 2**64 - 1)), max_size=150))
def test_packed_numbers_read_back(values):
    words = packed_ids.pack(np.array(values, np.uint64))
    assert packed_ids.unpack(words).tolist() == values


def test_small_numbers_share_words():
    assert len(packed_ids.pack(np.ones(600, np.uint64))) == 10
    assert len(packed_ids.pack(np.full(400, 2**15 - 1, np.uint64))) == 100


def test_token_files_read_back_in_order(spark, workdir):
    library = Tokenizer.from_file(BYTE_FILE)
    docs = documents(spark, ODD * 3).repartition(5)
    packed_ids.write_token_files(docs, f"{workdir}/ids", BYTE_FILE, end_id=7)
    rows = packed_ids.read_token_files(spark, f"{workdir}/ids").orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, ODD * 3, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 7]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    packed_ids.write_token_files(docs.limit(0), f"{workdir}/none", BYTE_FILE)
    assert packed_ids.read_token_files(spark, f"{workdir}/none").count() == 0


def test_rows_without_or_with_equal_ids_keep_their_tokens(spark, workdir):
    rows = [(None, "b"), (5, "c"), (5, "a"), (None, None), (5, "c")]
    packed_ids.write_token_files(spark.createDataFrame(rows, "doc_id int, text string"), f"{workdir}/ids", BYTE_FILE)
    found = packed_ids.read_token_files(spark, f"{workdir}/ids").orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 5, 5, 5]
    assert sorted(r.n_tokens for r in found) == [1, 2, 2, 2, 2] and [r.start for r in found[2:]] == [3, 5, 7]


def test_sparse_product_equals_the_dense_one():
    pick = np.random.default_rng(5)
    dense = [pick.integers(0, 3, shape) * (pick.random(shape) < 0.3) for shape in ((7, 9), (9, 5))]
    left, right = (token_links.Sparse(np.concatenate([[0], np.cumsum((m > 0).sum(axis=1))]), np.nonzero(m)[1], m[np.nonzero(m)]) for m in dense)
    for product, want in ((token_links.multiply(left, right, 5), dense[0] @ dense[1]), (left.transposed(9), dense[0].T)):
        got = np.zeros_like(want)
        got[product.rows(), product.columns] = product.values
        assert (got == want).all()
    assert (left.times(np.arange(9)) == dense[0] @ np.arange(9)).all()


def plain_links(texts):
    """Tokens, groups and links of each text, walking along both token lists."""
    a_coder, b_coder = Tokenizer.from_file(BYTE_FILE), SentencePieceProcessor(model_file=PIECE_FILE)
    a_coder.encode_special_tokens = True
    value = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    for text in texts:
        a = [(i, bytes(value[c] for c in a_coder.id_to_token(i))) for i in a_coder.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if b_coder.is_byte(i) else p.replace("▁", " ").encode()) for i in (b_coder.encode(text) if text else []) for p in [b_coder.id_to_piece(i)]]
        if not b"".join(s for _, s in a) == b"".join(s for _, s in b) == f" {text}".encode():
            a = b = []
        ends_a, ends_b = (np.cumsum([len(s) for _, s in tokens], dtype=int).tolist() for tokens in (a, b))
        cuts = sorted({*ends_a} & {*ends_b})
        groups = [[[i for (i, _), end in zip(tokens, ends) if low < end <= high] for tokens, ends in ((a, ends_a), (b, ends_b))] for low, high in zip([0, *cuts], cuts)] if len(a) < 500 else None
        links, i, j = [], 0, 0
        while i < len(a):
            links.append((a[i][0], b[j][0]))
            i, j = i + (ends_a[i] <= ends_b[j]), j + (ends_b[j] <= ends_a[i])
        yield len(a), len(b), len(cuts), groups, links


@pytest.mark.parametrize("common", [token_links.COMMON_PAIRS, 5])
def test_token_links_against_a_walk(spark, common):
    texts = [*ODD, "unbelievable tokenization, isn't it?", "unbelievable odd words: zxqv 12345"]
    want = list(plain_links(texts))
    counts = Counter(link for *_, links in want for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = token_links.align_texts(documents(spark, texts), BYTE_FILE, PIECE_FILE, common=common).orderBy("doc_id").collect()
    for row, (n_a, n_b, n_groups, groups, links) in zip(rows, want, strict=True):
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, n_groups, len(links))
        assert (row.n_best, row.count_sum) == (sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links))
        if groups is not None:
            assert row.groups == ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
            assert row.n_shared == sum(len(a) * len(b) for a, b in groups)


def test_token_links_of_no_texts(spark):
    assert token_links.align_texts(documents(spark, ["x"]).limit(0), BYTE_FILE, PIECE_FILE).count() == 0
    only_empty = token_links.align_texts(documents(spark, [None, ""]), BYTE_FILE, PIECE_FILE).collect()
    assert [(r.n_a, r.count_sum, r.groups) for r in only_empty] == [(0, 0, "")] * 2


def plain_phrases(rows, least, top, longest):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, own in counts.items():
        n = sum(a for p, a in own.items() if len(p) == 1)
        found = [p for p, a in own.items() if len(p) > 1 and a >= least]
        gone = {p[i:j] for p in found for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and own[p] >= own[p[i:j]]}
        ranked = []
        for p in set(found) - gone:
            score, _, l, r = min((1000 * own[p] * n // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -own[p], " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, n, -score


@pytest.mark.parametrize("longest, top", [(5, 2000), (3, 6)])
def test_phrases_against_all_runs_of_words(spark, longest, top):
    pick = random.Random(11)
    parts = ["New York", "the city of", "The", "a a a", "red, green", "é Éa", "of the", "\x00 ß", "one two three four five six", "x.\ty\n", "house"]
    texts = [" ".join(pick.choices(parts, [3, 3, 9, 2, 2, 1, 4, 1, 2, 2, 5], k=40)) for _ in range(30)] + ODD
    docs = documents(spark, texts)
    got = phrases.mine_phrases(docs, longest=longest, least=6, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in got.collect()} == set(plain_phrases([(r.lang, r.text) for r in docs.collect()], 6, top, longest))
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


@pytest.mark.parametrize("least, most_held", [(40, 1 << 20), (40, 1), (300, 1 << 20)])
def test_only_phrases_that_may_be_frequent_are_counted_one_by_one(spark, monkeypatch, least, most_held):
    monkeypatch.setattr(phrases, "MOST_HELD", most_held)
    texts = ["red house " + " ".join(f"w{i}x{j} of" for j in range(20)) for i in range(least)]
    relation = phrases._word_relation(documents(spark, texts).drop("lang").selectExpr("*", "'en' AS lang").repartition(4), "lang")
    assert np.bitwise_count(phrases._crowded(relation, least)).sum() == 1
    (row,) = phrases._frequent_longer(relation, least).collect()
    red, house = phrases.hash_words(pa.array(["red", "house"]), phrases.xxhash.xxh32_intdigest("en")).view(np.int64)
    assert (row.start, row.word, row.a) == (red, house, least)
    assert phrases._number(np.array([red]), np.array([house])).tolist() == [row.phrase]
