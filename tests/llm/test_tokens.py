"""Token ids, packing and token counts: round trips and brute-force versions."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from corpus import table, texts

from rebatewise.llm.byte_tokens import ByteTokens
from rebatewise.llm.packing import pack, packed_documents, plan
from rebatewise.llm.piece_tokens import PieceTokens, encode_documents
from rebatewise.llm.token_counts import count_tokens


def vocabulary(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts() -> list[str]:
    rng = random.Random(1)
    return ["", " ", "  a", "a  b   c", "a \nb", "a\n b", "\n \n b \t c ", "▁ x▁y", "don't <|endoftext|>",
            "<|endoftext|><|endoftext|>", "a <|endoftext|> b  <|endoftext|>c", "a <|endoftext| > b",
            "x" * 3000, "a\0b \0", "é ü  z　 q", "x\x1c y", "日本 語 12 𝒳 3.4", *filter(None, texts()[:40]),
            *("".join(rng.choice("  \nab1.'éß日𝒳the") for _ in range(30)) for _ in range(500))]


def test_byte_tokens_equal_the_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    want = [x.ids for x in tokenizer.encode_batch(odd_texts(), add_special_tokens=False)]
    found = ByteTokens(vocabulary("byte_bpe_50k.tiktoken")).encode(odd_texts())
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == want


def test_piece_tokens_equal_the_library():
    import sentencepiece
    model = vocabulary("piece_bpe_32k.model")
    want = sentencepiece.SentencePieceProcessor(model_file=model).encode(odd_texts(), num_threads=1)
    found = PieceTokens(model).encode(odd_texts())
    assert [np.frombuffer(x, "<i4").tolist() for x in found] == want


def test_documents_decode_to_their_text(spark):
    docs = table(spark, texts())
    got = encode_documents(docs, vocabulary("piece_bpe_32k.model"))
    assert got.count() == docs.count()
    assert got.filter("NOT round_trip OR size(ids) != n_tokens").count() == 0


def check_places(rows, size: int) -> int:
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        held.sort()
        ends = [a + b for a, b in held]
        assert [a for a, _ in held] == [0, *ends[:-1]] and ends[-1] <= size
    return len(sequences)


def test_plan_places_every_piece_and_wastes_little():
    rng = np.random.default_rng(2)
    for size, n in ((16, 50), (64, 5000), (2048, 20_000), (8, 0)):
        lengths = rng.integers(1, size + 1, n) // rng.integers(1, 5, n) + 1
        counts = np.bincount(np.minimum(lengths, size), minlength=size + 1)
        slots = plan(counts)
        placed = np.zeros(size + 1, int)
        for length, first, times, _, _ in sorted(slots):
            assert first == placed[length]
            placed[length] += times
        assert (placed == counts).all()
        used = max((s + t for _, _, t, s, _ in slots), default=0)
        assert used <= -(-int((counts * np.arange(size + 1)).sum()) // size) * 1.02 + 1


def test_packed_documents_hold_all_tokens(spark):
    rows = texts()
    tokens = ByteTokens(vocabulary("byte_bpe_50k.tiktoken"))
    for size in (64, 2048):
        got = packed_documents(table(spark, rows), size, tokens_file(), with_ids=True).collect()
        check_places(got, size)
        ids = defaultdict(list)
        for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
            assert r.start == sum(len(x) // 4 for x in ids[r.doc_id]) and len(r.ids) == 4 * r.length
            assert r.ids_crc32 == zlib.crc32(r.ids) and (r.piece == 0 or r.length == size)
            ids[r.doc_id].append(bytes(r.ids))
        assert {k: b"".join(v) for k, v in ids.items()} == \
            {i * 3 + 1: x + bytes(4) for i, x in enumerate(tokens.encode([t or "" for t in rows]))}
    assert packed_documents(table(spark, rows).limit(0)).count() == 0


def tokens_file() -> str:
    return vocabulary("byte_bpe_50k.tiktoken")


def test_pack_with_one_length_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, 5)] * 7 + [(None, 5), (2, 3)], "id long, length long")
    assert check_places(pack(rows, 10).collect(), 10) == 5


def test_token_counts_across_blocks(spark):
    rng = random.Random(4)
    blocks, want = [], set()
    for f, block in (("a", 7), ("b", 1), ("c", 100), ("d", 3)):
        ids = [rng.choice([9, 1, 2, 3, 4]) for _ in range(4000 if f == "b" else 300)] + [9] * (f == "c")
        start = n = 0
        for i, x in enumerate(ids):
            if x == 9:
                want.add((f, n, start, i - start, True))
                start, n = i + 1, n + 1
        if start < len(ids):
            want.add((f, n, start, len(ids) - start, False))
        blocks += [(f, i, bytearray(np.array(ids[i:i + block], "<u2").tobytes()))
                   for i in range(0, len(ids), block)]
    blocks += [("empty", 0, bytearray()), ("null", 0, None)]
    made = spark.createDataFrame(blocks, "file string, offset long, content binary").repartition(6)
    got = [tuple(r) for r in count_tokens(made, 9).collect()]
    assert len(got) == len(want) and set(got) == want
    assert count_tokens(made.limit(0), 9).count() == 0
