"""The digests and counts that the ready-made queries return, against plain Python over the same tables."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
from tokenizers import Tokenizer

from runlake.llm import queries
from runlake.sources.tables import read_table


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_archived_pages(spark, small_dir):
    found, first = {r.page_id: r for r in queries.archived_pages(spark, small_dir).collect()}, {}
    pages = sorted(read_table(spark, small_dir, "pages").collect(), key=lambda p: p.page_id)
    for page in pages:
        body = (page.html or "").encode()
        holder = first.setdefault(body, page.page_id) if len(body) >= 100 else page.page_id
        r, revisit = found[page.page_id], holder != page.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(body), sha256(body))
        assert (r.record_type, r.refers_to) == (("revisit", holder) if revisit else ("response", None))
    assert len(found) == len(pages)


def test_exact_duplicates(spark, small_dir):
    groups: dict[str, list[int]] = {}
    for doc in read_table(spark, small_dir, "documents").collect():
        groups.setdefault(re.sub("[\x20\x09-\x0D]+", " ", doc.text or ""), []).append(doc.doc_id)
    expected = {(i, min(ids), len(ids), i == min(ids), sha256(text)) for text, ids in groups.items() for i in ids}
    found = queries.exact_duplicates(spark, small_dir).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {tuple(r) for r in found.collect()} == expected


def test_tokens_and_pieces(spark, small_dir, vocabulary_dir):
    library = Tokenizer.from_file(f"{vocabulary_dir}/byte_bpe_50k.json")
    ids = {d.doc_id: library.encode(d.text or "", add_special_tokens=False).ids for d in read_table(spark, small_dir, "documents").collect()}
    coded = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.token_round_trip(spark, small_dir).collect()}
    assert coded == {i: (len(x), sha256(",".join(map(str, x))), sha256(library.decode(x, skip_special_tokens=False))) for i, x in ids.items()}
    pieces = queries.packed_sequences(spark, small_dir).collect()
    assert sum(p.length for p in pieces) == sum(len(x) + 1 for x in ids.values())
    for p in pieces:
        whole = [*ids[p.doc_id], 0]
        assert (p.doc_tokens, p.ids_crc32) == (len(whole), zlib.crc32(np.array(whole[p.start:p.start + p.length], "<u4").tobytes()))


def test_summarised_chats(spark, small_dir):
    turns = read_table(spark, small_dir, "conversations")
    chats: dict[int, list] = {}
    for t in turns.orderBy("turn").collect():
        chats.setdefault(t.conv_id, []).append((t.role, t.text or ""))
    found = {r.conv_id: r for r in queries.summarised_chats(turns).collect()}
    assert found.keys() == chats.keys()
    for i, said in chats.items():
        loss = "".join(text for role, text in said if role == "assistant")
        assert (found[i].n_turns, found[i].turns_sha256) == (len(said), sha256("".join(f"{r}\n{t}\n" for r, t in said)))
        assert (found[i].loss_chars, found[i].loss_sha256) == (len(loss), sha256(loss))
