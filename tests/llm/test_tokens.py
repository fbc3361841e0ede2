"""Token ids and counts against the tokenizer libraries, and packing as a round trip."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from civicledger.llm import simple8b
from civicledger.llm.piece_codec import PieceCodec, encode_pieces
from civicledger.llm.text_batch import TextBytes
from civicledger.llm.token_counts import count_tokens, prefix_within
from civicledger.llm.token_store import read_tokens, write_tokens

# Invented for the test: white space of all kinds, special strings, marks, scripts and long runs.
TEXTS = [
    None, "", " ", "  a  b\n\tc ", "▁▁ x ▁", "a" * 3000, " " * 100 + "x", "<s>hi</s> <0x41>", "x<|endoftext|>hi <|endoftext|>",
    "x\0y \x1c\x1d z", "日本語 テキスト。", "É Á à  ΣΑΣ", "a  b 　 c", "...)))((", "☃" * 50 + " Á", "\r\n\r\n  {\n",
    "don't %'t '''s 123,456.78 % we'll 'twas", "12ab34 é1é", "é ≠ %́x", "The thing, the thing. THE THING!!",
]
# Equal for sums of powers modulo 2^64: a Thue-Morse sequence in two letters, and with these swapped.
MORSE = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
TEXTS += [MORSE, MORSE.translate({97: "b", 98: "a"})]


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(2)
    made = ["".join(rng.choice(list("ab eé'.\n %T1"), rng.integers(1, 80))) for _ in range(200)]
    rows = [(i * 3, t, "x") for i, t in enumerate(TEXTS + made)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, n_tokens string").repartition(5)


def test_pieces_match_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in encode_pieces(docs, file("piece_bpe_32k.model"), with_text=True).collect():
        ids = library.encode(texts[row.doc_id])
        assert (row.ids, row.n_tokens, row.decoded) == (ids, len(ids), library.decode(ids))
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(row.decoded.encode()).hexdigest()


def test_a_wrong_encoding_of_any_text_stops_the_job(monkeypatch):
    right = PieceCodec.merge
    monkeypatch.setattr(PieceCodec, "merge", lambda self, text: right(self, text)[::-1] if "rare" in text else right(self, text))
    compute = []
    monkeypatch.setattr("civicledger.llm.piece_codec.map_texts", lambda docs, run, *_: compute.append(run))
    monkeypatch.setattr("civicledger.llm.piece_codec._codecs", {})
    encode_pieces(None, file("piece_bpe_32k.model"))
    compute[0](TextBytes.of(["plain text"] * 60))
    with pytest.raises(ValueError, match="rarely"):
        compute[0](TextBytes.of(["plain text"] * 30 + ["rarelyseen 12"] + ["plain text"] * 29))


def test_counts_match_the_library_at_every_prefix(docs):
    library = Tokenizer.from_file(file("byte_bpe_50k.json"))
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = count_tokens(docs, file("byte_bpe_50k.json"), 9, with_prefixes=True).withColumn("fits_3", prefix_within(3))
    for row in found.dropDuplicates(["doc_id"]).collect():
        whole = texts[row.doc_id].encode()
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(whole), count(whole.decode()), row.n_tokens > 9)
        prefixes = dict(zip(row.prefix_bytes, row.prefix_tokens))
        text = whole.decode()
        assert prefixes == {len(text[:n].encode()): count(text[:n]) for n in range(1, len(text) + 1)}
        assert row.fits_bytes == max([0, *(n for n, tokens in prefixes.items() if tokens <= 9)])
        assert row.fits_3 == max([0, *(n for n, tokens in prefixes.items() if tokens <= 3)])


def test_texts_in_one_piece_are_cut_where_the_budget_ends(spark):
    # Made up for the test: wide spaces, special strings and long text without spaces.
    texts = ["one no-break\u00a0space " * 40, "日本語の文章には空白がない" * 30, "ordinary words<|endoftext|> " * 30, "x\u3000 're 'v\u2003\u2003ll  " * 20, "é" * 300]
    library = Tokenizer.from_file(file("byte_bpe_50k.json"))
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for limit in (5, 50):
        for row in count_tokens(docs, file("byte_bpe_50k.json"), limit).collect():
            fits = [n for n in range(len(row.text) + 1) if count(row.text[:n]) <= limit]
            assert row.over_limit and row.fits_bytes == len(row.text[: fits[-1]].encode()) > 0


def test_store_gives_back_what_was_written(spark, docs, tmp_path):
    library = Tokenizer.from_file(file("word_bpe_49k.json"))
    write_tokens(docs, file("word_bpe_49k.json"), 2, str(tmp_path / "store"))
    start = 0
    rows = sorted((r.doc_id, r.text or "") for r in docs.collect())
    for row, (doc_id, text) in zip(read_tokens(spark, str(tmp_path / "store")).orderBy("doc_id", "start").collect(), rows, strict=True):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_store_of_no_documents(spark, docs, tmp_path):
    write_tokens(docs.limit(0), file("word_bpe_49k.json"), 2, str(tmp_path / "none"))
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 59, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("bits", [1, 6, 16, 32, 64])
def test_packing_round_trip(n, bits):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, 2**64 - 1, n, np.uint64, endpoint=True) >> rng.integers(64 - bits, 64, n).astype(np.uint64)
    assert (simple8b.unpack(*simple8b.pack(ids), n) == ids).all()
