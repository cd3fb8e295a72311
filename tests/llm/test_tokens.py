import os
import random
import struct
import zlib

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import bpe_counts, packing
from .rows import SCHEMA, documents

LETTERS = list("ab c\n\t' sΣ1½²  é́日!_<|>\x00\x1c​")


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def odd_texts():
    chance = random.Random(2)
    special = ["<|endoftext|>a <|endoftext|> b<|startoftext|>", "x" * 5000, "", " \n", "'ll've \x1f 's", "İ ΑΣ é"]
    return special + ["".join(chance.choices(LETTERS, k=40)) for _ in range(1500)]


def test_counts_equal_the_library(folder):
    file = f"{folder}/byte_bpe_50k.json"
    texts = odd_texts()
    library = Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)
    assert [len(e.ids) for e in library] == list(map(bpe_counts.BpeCounter(file), texts))


def test_chunk_ids_equal_the_library(folder):
    file = f"{folder}/word_bpe_49k.json"
    texts = odd_texts()
    library = Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)
    ids, bounds = packing.ChunkEncoder(file)(pa.array(texts))
    assert [e.ids for e in library] == [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]


def test_chunk_ids_of_every_letter_before_punctuation(folder):
    """Normalisation takes some letters apart; their marks then belong to what follows."""
    file = f"{folder}/word_bpe_49k.json"
    texts = [f"{c}, a{c}.b {c}'s x{c}! {c}{c}" for c in map(chr, range(0x110000)) if c.isalpha() and not "\u3400" < c < "\ud7a4" and c < "\U00020000"]
    library = Tokenizer.from_file(file).encode_batch_fast(texts, add_special_tokens=False)
    ids, bounds = packing.ChunkEncoder(file)(pa.array(texts))
    assert not [t for t, e, a, b in zip(texts, library, bounds, bounds[1:]) if e.ids != ids[a:b].tolist()]


def test_count_column_handles_nulls(spark, folder):
    docs = spark.createDataFrame(documents(), SCHEMA)
    counted = bpe_counts.with_token_count(docs, f"{folder}/byte_bpe_50k.json")
    assert counted.count() == len(documents())
    assert {r.n_tokens for r in counted.filter("text is null or text = ''").collect()} == {0}


def test_pieces_cover_documents_and_fill_sequences(spark, folder):
    rows = [r for r in documents(count=200) if r[0] is not None]
    rows = list({r[0]: r for r in rows}.values())
    file = f"{folder}/word_bpe_49k.json"
    found = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), file).collect()
    library = Tokenizer.from_file(file)
    by_document, by_sequence = {}, {}
    for r in found:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = [ids[i : i + 4096] for i in range(0, len(ids), 4096)]
        own = sorted(by_document[doc_id], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in own] == [(i, 4096 * i, len(p)) for i, p in enumerate(pieces)]
        assert [r.ids_crc32 for r in own] == [zlib.crc32(struct.pack(f"<{len(p)}I", *p)) for p in pieces]
    for own in by_sequence.values():
        end = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 4096
    assert len(by_sequence) <= sum(r.length for r in found) // 4096 + 1


def test_local_search_empties_bins():
    import numpy as np

    lengths = np.array([6, 6, 5, 5, 4, 4, 3, 3, 4])  # 40 in bins of 10
    poor = [[0, 7], [1, 6], [2, 4], [3, 5], [8]]
    packed = packing.improve(poor, lengths, 10)
    assert len(packed) == 4
    assert sorted(p for b in packed for p in b) == list(range(9))


def test_packing_an_empty_table(spark, folder):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), f"{folder}/word_bpe_49k.json").count() == 0
