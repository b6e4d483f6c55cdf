"""Operators on whole texts, against plain versions of what they compute."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash

from voltlake.llm import byte_bpe, components, exact_dedup, mixture, repeats, simhash
from voltlake.llm.common import join_groups


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_token_ids_equal_a_known_encoder_and_decode_to_the_text(spark, corpus):
    rows, frame = corpus
    path = byte_bpe.vocabulary_path()
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = byte_bpe.read_ranks(spark, path)
    got = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(frame, tokens), tokens).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        assert got[doc_id].token_ids == known.encode_ordinary(text or "")
        assert bytes(got[doc_id].decoded).decode() == (text or "")
    digest = byte_bpe.digests(byte_bpe.decode(byte_bpe.encode(frame, tokens), tokens)).where("doc_id = 60").first()
    ids = got[60].token_ids
    assert digest.n_tokens == len(ids)
    assert digest.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_ids_are_decoded_together(spark):
    lists = [[i % 3] * (i % 5) if i % 7 else None for i in range(700)]
    tokens = [b"a", b"\xc3", b"\xa9 b"]
    expected = [b"".join(tokens[i] for i in ids or []) for ids in lists]
    assert byte_bpe._joined(pa.array(lists, pa.list_(pa.int32())).slice(300), tokens).to_pylist() == expected[300:]
    frame = spark.createDataFrame(list(enumerate(lists)), "doc_id int, token_ids array<int>")
    assert [bytes(r.decoded) for r in byte_bpe.decode(frame, tokens).orderBy("doc_id").collect()] == expected


def test_perfect_hash_finds_its_keys_and_no_others():
    keys = [str(i).encode() for i in range(3000)]
    found = byte_bpe.PerfectHash(keys)
    assert [found.find(k) for k in keys] == list(range(3000))
    assert sorted(found.slots) == list(range(3000))
    assert all(found.find(str(i).encode()) == -1 for i in range(3000, 6000))
    assert byte_bpe.PerfectHash([]).find(b"a") == -1


def test_every_pair_of_bits_is_dropped_by_some_mask():
    for distance in (2, 4):
        masks = simhash.covering_masks(distance)
        for i in range(64):
            for j in range(64):
                assert any(not m >> i & 1 and not m >> j & 1 for m in masks)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    """The smallest id reachable from each, over all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_equal_all_pairs(corpus):
    rows, frame = corpus
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    groups = plain_groups(prints, 2)
    got = simhash.near_duplicates(frame).select("doc_id", simhash.fingerprint_text(), "component_id").collect()
    assert sorted(tuple(r) for r in got) == sorted((i, f"{p:016x}", groups[i]) for i, p in prints.items())


def test_texts_that_share_an_id_are_grouped_apart(spark):
    words = [" ".join(f"{w}{i}" for i in range(300)) for w in "abc"]
    rows = [(1, words[0]), (2, words[0].upper()), (2, words[1]), (3, words[2]), (3, words[2]), (None, words[1].upper())]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(frame).collect()]
    assert Counter(got) == Counter([(1, 1), (2, 1), (2, 2), (3, 3), (3, 3), (None, 2)])
    left = simhash.drop_near_duplicates(frame)
    assert sorted(map(tuple, left.collect())) == [(1, words[0]), (2, words[1]), (3, words[2])]


def test_large_sets_of_like_fingerprints_keep_every_link(spark):
    near = [1 << i | 1 << j for i in range(16) for j in range(i)]  # all equal under some masks
    apart = [p ^ 0x7FFF000000000000 for p in near[:50]]
    prints = {n: p for n, p in enumerate(near + apart)}
    frame = spark.createDataFrame([(n, p) for n, p in prints.items()], "node long, fingerprint long")
    links = simhash.near_links(frame, 2)
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= 4 for r in links.collect())
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert {n: got.get(n, n) for n in prints} == plain_groups(prints, 2)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (5, None), (200, 190), (190, 200)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)} | {190: 190, 200: 190}
    assert sorted(map(tuple, got)) == sorted(expected.items())


def test_exact_groups(corpus):
    rows, frame = corpus
    groups = defaultdict(list)
    for r in rows:
        groups[lower(r[1])].append(r[0])
    expected = [
        (r[0], max(g := groups[lower(r[1])]), len(g), r[0] == max(g), hashlib.sha256(lower(r[1]).encode()).hexdigest()) for r in rows
    ]
    assert sorted(map(tuple, exact_dedup.duplicate_groups(frame).collect())) == sorted(expected)
    kept = exact_dedup.drop_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_one_of_repeated_rows_is_kept(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "A"), (None, "b")], "doc_id long, text string")
    got = exact_dedup.duplicate_groups(rows).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert Counter(map(tuple, got)) == Counter([(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (None, None, 1, True)])
    left = exact_dedup.drop_duplicates(rows.union(spark.createDataFrame([(1, "b"), (1, "c")], rows.schema)))
    assert sorted(map(tuple, left.collect())) == [(1, "a"), (1, "b"), (1, "c")]


def test_dedup_joins_no_texts_by_shuffle(spark, corpus):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = exact_dedup.drop_duplicates(corpus[1])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def plain_removal(texts: dict[int, bytes], length: int) -> dict[int, tuple]:
    seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    found = {}
    for doc_id, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = [m.span() for m in re.finditer(b"\1+", gone)]
        found[doc_id] = (len(t), spans, bytes(b for b, x in zip(t, gone) if not x))
    return found


def removal(frame, length: int) -> dict[int, tuple]:
    got = repeats.remove_repeats(frame, length).collect()
    return {r.doc_id: (r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in got}


def test_repeated_passages_equal_a_count_of_all_strings(corpus, monkeypatch):
    rows, frame = corpus
    expected = plain_removal({r[0]: (r[1] or "").encode() for r in rows}, 200)
    assert any(e[1] and e[2] for e in expected.values())
    assert removal(frame, 200) == expected
    # Also when large buckets are spread, and texts are worked on in pieces.
    monkeypatch.setattr(repeats, "REFINED_TOGETHER", 2)
    assert removal(frame, 200) == expected


def test_strings_that_differ_in_one_bit_have_names_of_their_own(spark, nothing):
    text = bytearray(random.Random(3).randbytes(200))
    names = {int(repeats.string_names(bytes(text), 200)[0][0])}
    for bit in range(8 * len(text)):
        text[bit // 8] ^= 1 << bit % 8
        names.add(int(repeats.string_names(bytes(text), 200)[0][0]))
        text[bit // 8] ^= 1 << bit % 8
    assert len(names) == 1 + 8 * len(text)

    # Made up: 199 shared bytes, then different ones.
    shared = "".join(random.Random(4).choices("abcdefgh ", k=199))
    texts = {i: shared[i // 2 :] + "x" * (i // 2) + end for i, end in enumerate(["b", "\u2019", "C", "\u00e9"])}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert removal(frame, 200) == {i: (len(t.encode()), [], t.encode()) for i, t in texts.items()}


def test_buckets_are_never_cut():
    buckets = np.repeat([1, 2, 5, 6, 7], [3, 1, 9, 2, 2])
    assert list(repeats.whole_buckets(buckets, 4)) == [(0, 4), (4, 13), (13, 17)]
    assert list(repeats.whole_buckets(buckets[:0], 4)) == []


def test_groups_of_any_size_meet_their_rows(spark):
    rows = spark.createDataFrame([(i % 7 if i > 900 else 0, i) for i in range(1000)], "k long, i long")
    sizes = rows.groupBy("k").count()
    for n_rows in (1000, 20_000, 10**9):  # all groups are large, one is, none is
        joined = join_groups(rows, sizes, ["k"], "count", n_rows)
        assert Counter(map(tuple, joined.select("k", "i", "count").collect())) == Counter(map(tuple, rows.join(sizes, "k").select("k", "i", "count").collect()))


def test_runs_of_pieces_cover_every_string_once(monkeypatch):
    text = (b"some words here and there " * 30) + bytes(range(256)) * 3
    monkeypatch.setattr(repeats, "_PIECE", 300)
    _, _, start, strings = repeats.find_runs(text, 200)
    assert [s for a, n in zip(start, strings) for s in range(a, a + n)] == list(range(len(text) - 199))


def test_targets_share_the_excess_by_weight():
    assert mixture.targets([("a", 100), ("b", 100), ("c", 100)], (3, 1, 2), 1.5, 2.0) == [200.0, 250 / 3, 500 / 3]
    assert mixture.targets([("a", 10), ("b", 1000)], (3, 1, 2), 1.5, 2.0) == [20.0, 1495.0]
    assert mixture.targets([("a", 10), ("b", 10)], (1,), 9.0, 2.0) == [20.0, 20.0]
    assert mixture.targets([], (1,), 1.5, 2.0) == []


def test_mix_takes_each_target_and_no_text_too_often(corpus):
    rows, frame = corpus
    got = [tuple(r) for r in mixture.mixed_words(frame, (3, 1, 2), 1.5, 2.0).collect()]
    assert sorted(r[0] for r in got) == sorted(r[0] for r in rows)
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    source = {r[0]: r[3] for r in rows}
    total, taken, target = Counter(), Counter(), {}
    for doc_id, words in size.items():
        total[source[doc_id]] += words
    for doc_id, words, all_words, wanted, took, slot in got:
        assert (slot is None) == (took == 0)
        assert words == size[doc_id] and all_words == total[source[doc_id]] and 0 <= took <= 2 * words
        taken[source[doc_id]] += took
        target[source[doc_id]] = wanted
    order = sorted(total, key=lambda s: (s is None, s or ""))
    assert [target[s] for s in order] == mixture.targets([(s, total[s]) for s in order], (3, 1, 2), 1.5, 2.0)
    assert all(taken[s] == int(target[s]) for s in order)
    assert Counter(got) == Counter(tuple(r) for r in mixture.mixed_words(frame.repartition(3), (3, 1, 2), 1.5, 2.0).collect())


def test_schedule_stays_close_to_the_shares_all_along(corpus):
    rows = mixture.measure(corpus[1])
    sources = mixture.plan_sources(rows, (3, 1, 2), 1.5)
    plan = mixture.schedule(rows, sources, slot_words=16).join(rows.select("row", "source"), "row").collect()
    share = {r.source: r.wanted for r in sources.collect()}
    total = sum(share.values())
    slots = sorted({(r.slot, r.source) for r in plan}, key=lambda x: x[0])
    for end in range(100, len(slots), 100):
        read = Counter(s for _, s in slots[:end])
        assert all(abs(read[s] - end * share[s] / total) < 8 for s in share)


def test_mix_repeats_whole_rows(corpus):
    _, frame = corpus
    counts = {r.doc_id: round(r.taken / r["size"]) for r in mixture.mixed_words(frame, (3, 1, 2), 1.5).collect() if r["size"]}
    mixed = mixture.mix(frame, (3, 1, 2), 1.5)
    assert mixed.columns == frame.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({k: v for k, v in counts.items() if v})


def test_mix_lets_sources_take_turns(spark):
    rows = [(i, " ".join(["word"] * 256), f"s{i // 200}") for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    read = [r.source for r in mixture.mix(frame, (3, 1, 2), 0.5).collect()]
    assert Counter(read) == {"s0": 150, "s1": 50, "s2": 100}
    points = [slot * mixture.GOLDEN % 1 for slot in range(100)]
    turns = ["s0" if p < 1 / 2 else "s1" if p < 2 / 3 else "s2" for p in points]
    assert read[:200] == [s for s in turns for _ in range(2)]  # a slot holds two of these texts


def test_empty_tables(spark, nothing):
    tokens = byte_bpe.read_ranks(spark, byte_bpe.vocabulary_path())
    assert byte_bpe.digests(byte_bpe.decode(byte_bpe.encode(nothing, tokens), tokens)).count() == 0
    assert simhash.near_duplicates(nothing).count() == 0
    assert exact_dedup.drop_duplicates(nothing).count() == 0
    assert mixture.mixed_words(nothing, (1,)).count() == 0
    assert mixture.mix(nothing, (1,)).columns == nothing.columns
    assert repeats.remove_repeats(nothing).count() == 0
