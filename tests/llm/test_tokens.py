"""Token ids against the vocabulary's own library, and the packing of sequences."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from runlake.llm import bpe, packing


@pytest.fixture(scope="module")
def library(vocabulary_dir):
    return Tokenizer.from_file(f"{vocabulary_dir}/byte_bpe_50k.json")


def test_encoding_equals_the_library_on_random_text(library, vocabulary_dir):
    rng = random.Random(3)
    alphabet = "ab 'st \n\t \x1c\x85é１9_#日<|>🤷"
    texts = ["", "aaaaaaaaa", "it's", *("".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(2000))]
    ids, starts = bpe.encode_texts(texts, bpe.load_vocabulary(f"{vocabulary_dir}/byte_bpe_50k.json"))
    for i, expected in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert ids[starts[i]:starts[i + 1]].tolist() == expected.ids, texts[i]


def test_very_long_words_equal_the_library(library, vocabulary_dir):
    rng = random.Random(4)
    words = ["a" * 30_001, " " + "".join(rng.choices("abehinorst", k=200_000)), "".join(rng.choices("日é🤷=", k=9000)), "\n" * 5000, "=-" * 3000, "short"]
    texts = [*words, " ".join(words)]
    ids, starts = bpe.encode_texts(texts, bpe.load_vocabulary(f"{vocabulary_dir}/byte_bpe_50k.json"))
    for i, expected in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert ids[starts[i]:starts[i + 1]].tolist() == expected.ids, i


def test_round_trip_of_odd_texts(odd_docs, no_docs, library, vocabulary_dir):
    path = f"{vocabulary_dir}/byte_bpe_50k.json"
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    coded = {r.doc_id: r for r in bpe.decode(bpe.encode(odd_docs, path), path).collect()}
    assert coded.keys() == texts.keys()
    for i, text in texts.items():
        assert coded[i].ids == library.encode(text, add_special_tokens=False).ids
        assert coded[i].decoded == text
    assert bpe.encode(no_docs, path).collect() == []


@pytest.mark.parametrize("pieces", [0, 1, 60, 20_000])
def test_patterns_cover_the_demand_near_the_lower_bound(pieces):
    demand = np.bincount(np.random.default_rng(pieces).integers(1, 65, pieces), minlength=65)
    patterns, uses = packing.cutting_patterns(demand, 64)
    assert ((patterns * uses[:, None]).sum(axis=0) == demand).all()
    assert (patterns @ np.arange(65) <= 64).all()
    assert uses.sum() <= 1.01 * (demand * np.arange(65)).sum() / 64 + 20


def test_pieces_hold_every_token_once_and_fill_sequences(odd_docs, no_docs, library, vocabulary_dir):
    ranks = f"{vocabulary_dir}/byte_bpe_50k.tiktoken"
    rows = packing.pack_documents(odd_docs, ranks, with_ids=True).collect()
    for doc in odd_docs.collect():
        own = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.start)
        ids = [i for r in own for i in r.ids]
        assert ids == [*library.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.doc_tokens == len(ids) for r in own)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert own[-1].offset + own[-1].length <= 1024
    assert packing.pack_documents(no_docs, ranks).collect() == []


@pytest.mark.parametrize("size, grid", [(64, 4), (50, 2), (7, 1)])
def test_plan_fills_sequences_without_gaps(size, grid):
    lengths = np.random.default_rng(size).integers(1, size + 1, 5000)
    counts = np.bincount(lengths, minlength=size + 1)
    ranks = np.zeros(len(lengths), np.int64)
    for length in range(size + 1):
        ranks[lengths == length] = np.arange(counts[length])
    sequences, offsets = packing.Plan.of(counts, grid).place(lengths, ranks)
    order = np.lexsort((offsets, sequences))
    ends = (offsets + lengths)[order]
    new = np.append(True, np.diff(sequences[order]) > 0)
    assert (offsets[order] == np.where(new, 0, np.append(0, ends[:-1]))).all()
    assert ends.max() <= size and len(np.unique(sequences)) < 1.1 * lengths.sum() / size + 20


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + "\n \t" * 600_000 + "b", " " * 60_000 + "<|endoftext|>" + "\x1c " * 30_000 + "é" + "\u2003" * 70_000],
                         ids=["only", "within", "mixed"])
def test_long_white_space_encodes_as_in_the_library(library, vocabulary_dir, text):
    ids = packing.token_ids(text, f"{vocabulary_dir}/byte_bpe_50k.tiktoken")
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
