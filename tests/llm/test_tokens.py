"""Token stores, counts and BPE against the tokenizer libraries."""

from __future__ import annotations

import base64
import zlib
from collections import Counter

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from prospect_spark.llm import byte_bpe, token_counts, token_store
from prospect_spark.llm.word_pieces import load_tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_store_returns_ids_in_order_with_places(spark, docs, texts, tokenizers, tmp_path):
    path, tokenizer = f"{tokenizers}/byte_bpe_50k.json", Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    token_store.write_token_store(docs, str(tmp_path / "store"), path, end_id=2)
    store = token_store.read_token_store(spark, str(tmp_path / "store"))
    encoded = lambda t: tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
    assert Counter((r.doc_id, tuple(r.ids)) for r in store.collect()) == Counter((r[0], tuple(encoded(r[1]))) for r in texts)
    rows = sorted(token_store.token_digests(store).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    assert [r.doc_id for r in rows] == sorted((r[0] for r in texts), key=lambda i: -1 if i is None else i)
    assert {r.ids_crc32 for r in rows} == {zlib.crc32(np.array(encoded(r[1]), "<u4").tobytes()) for r in texts}
    assert {r.doc_id for r in token_store.read_token_store(spark, str(tmp_path / "store"), 4, 6).collect()} == {4, 5, 6}


def test_counts_equal_the_tokenizer_with_small_chunks(docs, texts, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    tokenizer = load_tokenizer(path)
    expected = Counter((r[0], len((r[1] or "").encode()), len(tokenizer.encode(r[1] or "", add_special_tokens=False))) for r in texts)
    for chunk, overlap in ((1 << 15, 256), (100, 8)):
        got = token_counts.count_tokens(docs, path, chunk=chunk, overlap=overlap).collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == expected
        assert all(r.over_limit == (r.n_tokens > 512) for r in got)


def test_bpe_equals_tiktoken_and_decodes_back(docs, texts, tokenizers):
    path = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    expected = Counter((r[0], tuple(library.encode_ordinary(r[1] or "")), (r[1] or "").encode()) for r in texts)
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in got) == expected


def test_empty_tables(spark, no_docs, tokenizers, tmp_path):
    path = f"{tokenizers}/byte_bpe_50k.json"
    token_store.write_token_store(no_docs, str(tmp_path / "none"), path)
    assert token_store.token_digests(token_store.read_token_store(spark, str(tmp_path / "none"))).count() == 0
    assert token_counts.count_tokens(no_docs, path).count() == 0
    assert byte_bpe.encode_texts(no_docs, f"{tokenizers}/byte_bpe_multi_50k.tiktoken").count() == 0
