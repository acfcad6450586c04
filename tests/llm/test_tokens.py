"""Token encoder, token store and packing against the tokenizers library."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoplens.llm.addressable_codes import DirectCodes, encode_ids, read_token_store, tokens_at, write_token_store
from shoplens.llm.packing import binary_lengths, pack_documents
from shoplens.llm.queries import byte_bpe_vocabulary
from shoplens.llm.tokens import TextEncoder
from shoplens.session import scratch_path

# Made up for the tests: odd spacing, scripts, markers and lengths.
TEXTS = [
    None, "", " ", "a", "\n\n x", "a \n b", "it's, don't!! 12.5 a.b ?!x  y\t\tz \n", "é, ». x", "a  \nb", "　 　x",
    "x<|endoftext|>y", "日本語。 テスト", "word " * 3000, "tab\x0bfeed\x0c end", "\x1c x \x1f", "same text", "same text",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(byte_bpe_vocabulary())


def ids_of(tokenizer, text) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_library(tokenizer):
    encoder = TextEncoder(byte_bpe_vocabulary(), max_pieces=5)
    for _ in range(2):
        ids, first = encoder.encode(pa.array(TEXTS, pa.string()))
        for i, text in enumerate(TEXTS):
            assert ids[first[i] : first[i + 1]].tolist() == ids_of(tokenizer, text), text


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
def test_codes_give_every_id_back(size):
    ids = np.random.default_rng(size).integers(0, 1 << 20, size).astype(np.uint32) >> np.random.default_rng(1).integers(0, 20, size).astype(np.uint32)
    codes = DirectCodes(encode_ids(ids))
    assert len(codes) == size
    assert codes.ids(0, size).tolist() == ids.tolist()
    for i in range(0, size, 97):
        assert codes[i] == ids[i]
        assert codes.ids(i, min(size, i + 60)).tolist() == ids[i : i + 60].tolist()
    with pytest.raises(IndexError):
        codes[size]


def documents(spark):
    rows = [(i * 3 % len(TEXTS), text, "extra", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int")


def test_store_round_trip(spark, tokenizer):
    docs, path = documents(spark), scratch_path(spark, f"store-{uuid.uuid4().hex}")
    write_token_store(docs, path, byte_bpe_vocabulary(), segment_ids=50)
    stored = {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read_token_store(spark, path).collect()}
    start, everything = 0, []
    for row in sorted(docs.collect()):
        ids = [*ids_of(tokenizer, row["text"]), 0]
        assert stored[row["doc_id"]] == (start, ids)
        start += len(ids)
        everything += ids
    asked = [0, 7, len(everything) - 1, len(everything), -1]
    found = {r["position"]: r["id"] for r in tokens_at(spark, path, spark.createDataFrame([(p,) for p in asked], "position long")).collect()}
    assert found == {p: everything[p] for p in asked[:3]}


def test_packing_covers_every_id_once(spark, tokenizer):
    pieces = pack_documents(documents(spark), byte_bpe_vocabulary(), longest=64).collect()
    texts = {r["doc_id"]: [*ids_of(tokenizer, r["text"]), 1] for r in documents(spark).collect()}
    found = {doc: [] for doc in texts}
    for piece in sorted(pieces, key=lambda p: p["start"]):
        assert piece["length"] & (piece["length"] - 1) == 0 and piece["length"] <= 64 and piece["offset"] == 0
        assert piece["start"] == len(found[piece["doc_id"]]) and piece["doc_tokens"] == len(texts[piece["doc_id"]])
        found[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert found == texts
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)


def test_binary_lengths():
    assert binary_lengths(4096 + 13, 2048) == (2048, 2048, 8, 4, 1)
    assert binary_lengths(1, 2048) == (1,)


def test_empty_tables(spark):
    empty = documents(spark).limit(0)
    assert pack_documents(empty, byte_bpe_vocabulary()).count() == 0
    path = scratch_path(spark, "store")
    write_token_store(empty, path, byte_bpe_vocabulary())
    assert os.path.basename(path) and read_token_store(spark, path).count() == 0
