"""Packing in open windows: an exact round trip, no padding, bounded memory."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from atlasgraph.llm.tokens import LONGEST_GAP, encoder, read_vocabulary
from atlasgraph.llm.window_packing import OpenWindows, pack_in_windows


def _reference_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("partitions", [1, 7])
def test_every_token_lies_in_one_full_sequence(spark, partitions):
    rng = random.Random(11)
    texts = [" ".join(rng.choice(["tree", "Été", "12.5%", "don't", "\n\n"]) for _ in range(rng.randrange(200)))
             for _ in range(90)] + [None, "", "word " * 3000, "a <|endoftext|> b", "same", "same"]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int, ids string").repartition(partitions)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_in_windows(docs, capacity=64, open_windows=4, with_ids=True).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text, *_ in rows:
        ids, at = _reference_ids(text), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            part = np.array(ids[at: at + r["length"]], "<u4").tobytes()
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(part))
            assert bytes(r["ids"]) == part
            at += r["length"]
        assert at == len(ids)
    sizes = []
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        sizes.append(end)
    odd = [n for n in sizes if n != 64]
    assert all(n < 64 and n & (n - 1) == 0 for n in odd) and len(odd) == len(set(odd))


def test_empty_table_and_repeated_ids(spark):
    assert pack_in_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    out = pack_in_windows(spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["doc_tokens"]) for r in out.collect()) == [(0, 2), (1, 2), (1, 2)]


def test_documents_that_fit_stay_whole_and_windows_stay_few():
    rng, packer, cuts = random.Random(2), OpenWindows(100, 8), 0
    for row in range(2000):
        for window in packer.add(row, np.arange(rng.randrange(1, 60))):
            assert sum(len(ids) for _, _, ids in window) == 100
            cuts += sum(start > 0 for _, start, _ in window)
        assert len(packer.windows) <= 8
    assert cuts <= 2000 * 30 / 100  # at most one cut for each window


def test_texts_with_very_long_gaps_are_encoded():
    encode = encoder(read_vocabulary())
    for gap in (" ", "\n"):
        text = "a" + gap * (LONGEST_GAP * 8) + "b"
        assert encode(text).tolist() == _reference_ids(text)
