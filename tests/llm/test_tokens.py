"""Token files, packing and counts against whole-text encoding with the tokenizer itself."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerframe.llm.packing import best_fit_decreasing, pack_documents
from ledgerframe.llm.range_coder import BlockError, decode_block, encode_block
from ledgerframe.llm.texts import load_tokenizer, most_frequent
from ledgerframe.llm.token_counts import count_tokens
from ledgerframe.llm.token_files import read_token_documents, write_token_files
from tests.llm.odd_texts import ODD_TEXTS, odd_documents


def whole_ids(tokenizer, text, end):
    return np.array([*load_tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids, end], "<u4")


@pytest.mark.parametrize("seed", range(12))
def test_blocks_give_back_their_ids(seed):
    random = np.random.default_rng(seed)
    ids = np.minimum(random.zipf(1.3, random.integers(0, 20_000)), random.integers(1, 1 << 19) - 1).astype("u4")
    ids = np.concatenate([ids, ids[: len(ids) // 2]])
    assert (decode_block(encode_block(ids)) == ids).all()


def test_repeated_ids_compress_and_damage_is_found():
    block = encode_block(np.tile(np.arange(40, dtype="u4"), 5000))
    assert len(block) < 40 * 5000 // 4
    for at in (0, 30, len(block) // 2, len(block) - 1):
        damaged = bytearray(block)
        damaged[at] ^= 1
        with pytest.raises(BlockError):
            decode_block(bytes(damaged))


def test_token_files_hold_every_text_in_order(spark, word_tokenizer, tmp_path):
    write_token_files(odd_documents(spark), str(tmp_path / "ids"), word_tokenizer, end_id=2)
    rows = sorted(read_token_documents(spark, str(tmp_path / "ids")).collect())
    start = 0
    for row, (doc_id, text) in zip(rows, enumerate(ODD_TEXTS), strict=True):
        ids = whole_ids(word_tokenizer, text, 2)
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark, word_tokenizer, byte_tokenizer, tmp_path):
    none = odd_documents(spark).where("doc_id < 0")
    write_token_files(none, str(tmp_path / "ids"), word_tokenizer, end_id=2)
    assert read_token_documents(spark, str(tmp_path / "ids")).count() == 0
    assert pack_documents(none, word_tokenizer, 1).count() == 0
    assert count_tokens(none, byte_tokenizer, 5).count() == 0


def test_packed_pieces_cover_every_id_once(spark, word_tokenizer):
    texts = dict(enumerate(ODD_TEXTS))
    rows = pack_documents(odd_documents(spark), word_tokenizer, end_id=1, size=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc_id, parts in pieces.items():
        ids, at = whole_ids(word_tokenizer, texts[doc_id], 1), 0
        for r in sorted(parts, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256


def test_best_fit_takes_the_tightest_window():
    random = np.random.default_rng(5)
    for _ in range(30):
        lengths, size = random.integers(1, 101, 200), 100
        window, offset = best_fit_decreasing(lengths, size)
        rooms: list[int] = []
        for i in np.argsort(-lengths, kind="stable"):
            fits = [r for r in rooms if r >= lengths[i]]
            room = min(fits, default=size)
            if fits:
                rooms.remove(room)
            assert offset[i] == size - room
            rooms.append(room - lengths[i])
        assert len(set(window)) == len(rooms)


def test_counts_match_whole_texts(spark, byte_tokenizer):
    tokenizer = load_tokenizer(byte_tokenizer)
    for row in count_tokens(odd_documents(spark), byte_tokenizer, limit=5).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert tuple(row)[1:] == (len(text.encode()), n, n > 5), text[:50]


def test_stored_documents_match_whole_texts(spark, word_tokenizer, byte_tokenizer, small_documents, tmp_path):
    docs = spark.read.parquet(small_documents)
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    write_token_files(docs, str(tmp_path / "ids"), word_tokenizer, end_id=2)
    for row in read_token_documents(spark, str(tmp_path / "ids")).collect():
        assert row.ids_crc32 == zlib.crc32(whole_ids(word_tokenizer, texts[row.doc_id], 2).tobytes())
    for row in count_tokens(docs, byte_tokenizer, 512).collect():
        assert row.n_tokens == len(load_tokenizer(byte_tokenizer).encode(texts[row.doc_id], add_special_tokens=False).ids)


def test_most_frequent_rows_stay_within_the_limit(spark):
    counted = spark.range(1, 2001).withColumn("n", F.floor(5000 / F.col("id")))
    best = {r.n for r in most_frequent(counted, 100)}
    found = most_frequent(counted, 100)
    assert 80 <= len(found) <= 100 and {r.id for r in found} == set(range(1, len(found) + 1)) and min(best) >= 50
    assert len(most_frequent(counted, 5000)) == 2000
    assert most_frequent(counted.withColumn("n", F.lit(3)), 100) == [] == most_frequent(counted.limit(0), 100)
