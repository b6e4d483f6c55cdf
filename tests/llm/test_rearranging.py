"""Fill-in-middle, chat formatting and the filter audit against plain versions of what they promise."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from voltlake.llm import chat_format, fill_middle, filter_audit, jobs

SHA = lambda text: hashlib.sha256(text.encode()).hexdigest()


def as_folder(workdir, **tables):
    """The tables as Parquet in a folder, as jobs read them."""
    for name, frame in tables.items():
        frame.write.parquet(f"{workdir}/{name}.parquet")
    return workdir


# ------------------------------------------------------------ fill in middle

def plainly_rearranged(doc_id, text):
    text = text or ""
    draws = [int(SHA(f"42:{'' if doc_id is None else doc_id}")[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    spm = draws[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), output, text


def test_fill_in_middle(spark, corpus, workdir):
    rows, docs = corpus
    # Made up: texts that hold marks, or parts of marks where they are cut.
    odd = [(1_000_000 + i, t, "", "", 0) for i, t in enumerate(["a <P> b", "<M>", "P> a< <S", "< < < P> S> M>", "<P", " a ", "  "] * 20)]
    more = spark.createDataFrame([*odd, (None, "no id at all", "", "", 0)], docs.select("doc_id", "text", "lang", "source", "n_chars").schema)
    docs = docs.unionByName(more, allowMissingColumns=True)
    made = fill_middle.restored(fill_middle.fill_in_middle(docs))
    names = "doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "restored"
    got = Counter(tuple(r) for r in made.select(*names).collect())
    expected = [plainly_rearranged(r[0], r[1]) for r in [*rows, *odd, (None, "no id at all")]]
    assert got == Counter(expected)
    assert {r[2] for r in expected} == {"plain", "psm", "spm"}

    digests = jobs.rearrange_documents(spark, as_folder(workdir, documents=docs)).collect()
    assert Counter((r.doc_id, r.form, r.output_sha256, r.restored_sha256) for r in digests) == Counter(
        (r[0], r[2], SHA(r[5]), SHA(r[6])) for r in expected
    )


def test_bytes_move_alike_in_small_blocks_and_batches(spark, corpus, monkeypatch):
    texts = [(t or "").encode() for _, t, *_ in corpus[0]]
    data, spans = np.frombuffer(b"".join(texts), dtype=np.uint8), fill_middle._spans(np.array([len(t) for t in texts]))
    form = np.array([i % 3 if t else 0 for i, t in enumerate(texts)])
    draws = np.random.default_rng(3).integers(0, 1 << 32, (2, len(texts)))
    whole = fill_middle.rearrange(data, spans, form, *draws)
    monkeypatch.setattr(fill_middle, "_BLOCK", 7)
    for a, b in zip(whole, fill_middle.rearrange(data, spans, form, *draws)):
        assert (a == b).all()
    text, text_spans = fill_middle.restore(*whole[:2], form)
    assert (text == data).all() and (text_spans == spans).all()


def test_nothing_to_rearrange(nothing):
    assert fill_middle.restored(fill_middle.fill_in_middle(nothing)).collect() == []


# ------------------------------------------------------------ conversations

TURNS = "conv_id long, turn long, role string, text string, segments int"


def invented_turns(seed):
    """Made-up conversations whose texts imitate control strings, with gaps, repeats and missing values."""
    rng = random.Random(seed)
    parts = [*chat_format.CONTROL, "\\", "<", "[", "\\/s>", "|im_end|>", "$1", "é\n", " ok ", "🙂"]
    rows = []
    for conv in range(40):
        for turn in range(rng.randint(1, 9)):
            text = rng.choice([None, "", "".join(rng.choices(parts, k=rng.randint(1, 8)))])
            role = rng.choice(["user", "assistant", "assistant", "system", None, "a<|im_sep|>b\n"])
            rows.append((conv, rng.choice([turn, turn, None, 2]), role, text, 1))
    rows += [(None, 0, "user", "alone", 1), (None, 0, "user", "alone", 1), rows[0]]
    rng.shuffle(rows)
    return rows


def test_conversations_read_back(spark):
    rows = invented_turns(1)
    conversations = defaultdict(list)
    for i, (conv, turn, role, text, _) in enumerate(rows):
        conversations[conv if conv is not None else f"alone {i}"].append((turn is not None, turn or 0, role or "", text or ""))
    expected = Counter()
    for conv, turns in conversations.items():
        # Ties go by role and text as they are stored, escaped.
        escaped = lambda t: re.sub(rf"([<\[])(\\*)({chat_format._RESTS})", r"\1\\\2\3", t)
        turns.sort(key=lambda t: (t[0], t[1], escaped(t[2]).encode(), escaped(t[3]).encode()))
        learned = "".join(t[3] for t in turns if t[2] == "assistant")
        read = "".join(f"{t[2]}\n{t[3]}\n" for t in turns)
        expected[conv if isinstance(conv, int) else None, len(turns), SHA(read), len(learned), SHA(learned)] += 1
    made = jobs.conversation_digests(spark.createDataFrame(rows, TURNS).repartition(5))
    assert Counter(tuple(r)[:5] for r in made.collect()) == expected


def test_neighbours_of_one_role_share_a_message(spark):
    rows = [(1, 1, "user", "a", 0), (1, 2, "user", "</s>", 0), (1, 3, "assistant", "<\\/s>", 0), (1, 4, "user", "b", 0)]
    made = chat_format.format_conversations(spark.createDataFrame(rows, TURNS))
    row = made.select("segments", chat_format.formatted().alias("formatted")).first()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>a<|im_sep|><\\/s><|im_end|><|im_start|>assistant<|im_sep|><\\\\/s><|im_end|>"
        "<|im_start|>user<|im_sep|>b<|im_end|>"
    )
    assert [s.text for s in row.segments if s.learned] == ["<\\\\/s>"]
    assert chat_format.format_conversations(spark.createDataFrame([], TURNS)).collect() == []


# ------------------------------------------------------------------- filters

def plainly_audited(docs, labels):
    """Every order run filter by filter."""
    least = {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    good, toxic = ({d for d, *tags in labels if d is not None and tags[i] == 1} for i in (0, 1))

    def failed(doc_id, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return "".join(letter for letter, fails in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search(r"[#$%&*|]", text)), doc_id is not None and doc_id > least[text],
        )) if fails)

    parts = defaultdict(list)
    for doc_id, text, _, source, _ in docs:
        parts[source or ""].append((doc_id, failed(doc_id, text)))
    found, shares = {}, Counter()
    for part, rows in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                fails = sum(f in r[1] for r in rows)
                shares[part, f] += len(gone)
                found[part, order, step] = [
                    len(left), len(gone), fails - len(gone), sum(r[1] == f for r in rows),
                    sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone),
                ]
    return {(part, order, step, *x, shares[part, order[step - 1]]) for (part, order, step), x in found.items()}


def test_filter_audit(spark, corpus, workdir):
    rows, docs = corpus
    rows = [*rows, (rows[30][0], rows[30][1], "", "s2", 0), (None, rows[30][1], "", "", 0), (None, "a b $", "", None, 0), (7_000_000, "x " * 300, "", "s1", 0), (7_000_001, "x " * 300, "", "s1", 0)]
    plain = docs.select("doc_id", "text", "lang", "source", "n_chars").schema
    labels = [(r[0], i % 2, int(i % 5 == 0)) for i, r in enumerate(rows) if i % 3] + [(rows[4][0], 1, 1), (rows[4][0], 0, 0), (None, 1, 1), (5, None, None)]
    folder = as_folder(workdir, documents=spark.createDataFrame(rows, plain), labels=spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = [tuple(r) for r in jobs.audit_filters(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == plainly_audited(rows, labels)


def test_orders_of_two_filters_and_none(spark):
    counts = spark.createDataFrame([("p", 3, 5), ("p", 1, 2), ("p", 0, 1)], "part string, fails int, docs long")
    rows = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley) for r in filter_audit.audit_orders(counts, "AB").collect()}
    assert rows == {("AB", 1): (1, 7, 0, 2, 9), ("AB", 2): (1, 0, 5, 0, 5), ("BA", 1): (3, 5, 0, 0, 5), ("BA", 2): (1, 2, 5, 2, 9)}
    assert filter_audit.audit_orders(counts.where("false"), "AB").collect() == []
    with pytest.raises(ValueError):
        filter_audit.audit_orders(counts, "ABCDEFGHI")
