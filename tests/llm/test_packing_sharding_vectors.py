"""Packing, sharding and the join of vectors against brute force."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from atlasgraph.llm.embedding_join import near_vectors
from atlasgraph.llm.packing import pack_documents, plan_sequences
from atlasgraph.llm.sharding import assign_shards


def test_packing_round_trip(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["tree", "Été", "12.5%", "don't", "\n\n"]) for _ in range(rng.randrange(200)))
             for _ in range(60)] + [None, "", "x" * 5000, "a <|endoftext|> b", "  two  blanks 　 wide"]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    out = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, piece int"), capacity=64, with_ids=True)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in out.collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert [x for r in own for x in r["ids"]] == ids
        assert all(r["length"] == 64 for r in own[1:]) and (len(own) == 1) == (len(ids) <= 64)
        for r in own:
            part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4")
            assert r["ids_crc32"] == zlib.crc32(part.tobytes())
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_plan_uses_every_piece_once_and_wastes_little():
    rng = np.random.default_rng(1)
    lengths = rng.lognormal(6.3, 1, 200_000).astype(int) % 2048 + 1  # spread as those of documents are
    counts = {int(k): int(n) for k, n in zip(*np.unique(lengths, return_counts=True))}
    used = defaultdict(int)
    plan = plan_sequences(counts, 2048)
    for pattern, times in plan:
        assert sum(pattern) <= 2048 and times > 0
        for length in pattern:
            used[length] += times
    assert used == counts
    assert sum(t for _, t in plan) <= 1.001 * lengths.sum() / 2048 + 1


def test_more_documents_only_split_what_overflows(spark):
    docs = [(i, "x" * 100) for i in range(260)]
    before, after = ({r["doc_id"]: r for r in assign_shards(spark.createDataFrame(docs[:n], "doc_id long, text string"),
                                                           max_bytes=5000).collect()} for n in (200, 260))
    held = defaultdict(int)
    for i, r in after.items():  # what the old shards would hold now
        held[next(b["shard"] for b in before.values() if r["shard"].startswith(b["shard"]))] += 100
    moved = {b["shard"] for i, b in before.items() if after[i]["shard"] != b["shard"]}
    assert moved == {shard for shard, n in held.items() if n > 5000} and moved < held.keys()


def test_shards_fit(spark):
    rng = random.Random(5)
    rows = [(i, "x" * rng.randrange(100), "s") for i in range(500)] + [(7, "same" * 20, "s")] * 100
    rows += [(900, "y" * 5000, None), (901, None, "s"), (None, "null id", "s")]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string"), max_bytes=1000).collect()
    size = defaultdict(int)
    for r in got:
        size[r["shard"]] += r["n_bytes"]
    assert len(got) == len(rows)
    assert all(r["shard_bytes"] == size[r["shard"]] for r in got)
    assert {r["doc_id"] for r in got if size[r["shard"]] > 1000 and r["n_bytes"]} == {900}
    names = sorted(s for s in size if "-" not in s)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # no prefix leads into another
    for a in names:  # no bucket was split that fits
        if a:
            assert sum(n for b, n in size.items() if b.startswith(a[:-1])) > 1000
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    x = np.concatenate([centres[rng.integers(0, 30, 400)] + 0.12 * rng.normal(size=(400, 16)), centres[:5], centres[:5]])
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None),
           (904, [None] + [1.0] * 15, 1), (905, [1.0, 2.0], 0), (906, [], 0), (907, [2 * a for a in rows[0][1]], 0)]
    unit = np.array([r[1] for r in [*rows, odd[-1]]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, labels = np.array([*range(len(rows)), 907]), np.array([*(r[2] for r in rows), 0])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    least = ids.copy()
    for _ in range(len(ids)):
        least = np.where(near, least[None, :], 10**6).min(1)
    want = {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(1), least)}
    want |= {r[0]: (0, r[0]) for r in odd[:-1]}
    got = near_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == want
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
