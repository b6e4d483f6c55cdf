"""Every stage of the corpus pipeline on small invented tables with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from voltlake.llm import rule_ensemble, simhash
from tests.llm.conftest import SCHEMA

STAGES = dict(corpus_pipeline.STAGES)
MIX, ENCODE = "mixing sources to target weights", "byte-level BPE encoding and decoding"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up prose that is labelled good, rows of symbols that are labelled bad, and odd rows without a label."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 9)))
    prose = lambda: " ".join(word() for _ in range(80)) + "."
    signs = lambda: " | ".join(word() for _ in range(40)) + " #"
    texts = {i: prose() if i % 3 else signs() for i in range(600)}
    texts |= {700: texts[1].upper().lower(), 701: texts[2] + " and more", 702: " ".join(word() for _ in range(30_000))}
    labels = [(i, int(i % 3 > 0)) for i in range(600)] + [(703, None), (None, 1)]
    rows = [(i, t, "xx", None if i % 7 == 0 else f"s{i % 2}", None) for i, t in texts.items()]
    rows += [rows[4], (703, None, None, None, None), (704, "", "", "", 0), (None, prose(), None, "s1", None)]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("kept")).withColumn("digest", F.lit(None).cast("int"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet")


def ids(df) -> Counter:
    return Counter(r.doc_id for r in df.select("doc_id").collect())


def test_bad_documents_go_and_good_ones_stay(spark, tables):
    folder, docs = tables
    kept = STAGES["quality classifier"](spark, docs, folder)
    assert kept.columns == docs.columns
    found = {i for i in ids(kept) if i is not None and i < 600}
    assert found == {i for i in range(600) if i % 3}


def test_each_document_is_judged_by_its_own_text(spark, tables):
    folder, docs = tables
    # Made up: good and bad texts that share ids, or have none.
    shared = docs.where("doc_id < 600").withColumns({"n_chars": F.col("doc_id"), "doc_id": F.when(F.col("doc_id") % 2 == 0, F.floor(F.col("doc_id") / 6))})
    model = rule_ensemble.learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.lit(False))
    kept = rule_ensemble.keep_good(shared, model, 0.7)
    assert Counter(r.n_chars for r in kept.collect()) == Counter(i for i in [*range(600), 4] if i % 3)
    assert "Join" not in kept._jdf.queryExecution().toString()


def test_one_of_each_text_stays(spark, tables):
    folder, docs = tables
    before, after = ids(docs), ids(STAGES["exact dedup"](spark, docs, folder))
    assert before - after == Counter([1, 4, 703])  # the copy with the greatest id stays, and one of two equal rows


def test_one_of_each_near_group_stays(spark, tables):
    folder, docs = tables
    kept = STAGES["SimHash near-dedup"](spark, docs.where("doc_id is null or doc_id not in (4, 704)"), folder)
    assert kept.columns == docs.columns
    after = ids(kept)
    assert after[1] == 1 and not after[700] and after[703] == after[None] == 1


def test_an_unrelated_text_with_the_id_of_a_near_copy_stays(spark, tables):
    folder, docs = tables
    few = docs.where("doc_id in (1, 2, 700)").withColumn("doc_id", F.when(F.col("doc_id") == 1, 1).otherwise(2).cast("long"))
    assert ids(STAGES["SimHash near-dedup"](spark, few, folder)) == Counter([1, 2])


def test_near_groups_are_the_same_when_rows_that_go_are_too_many_to_broadcast(spark, tables, monkeypatch):
    folder, docs = tables
    held = simhash.drop_near_duplicates(docs)
    monkeypatch.setattr(simhash, "HELD", 0)
    joined = simhash.drop_near_duplicates(docs)
    assert ids(held) == ids(joined) and ids(held)[4] == 1


def test_mix_repeats_documents_and_the_last_stage_encodes_them(spark, tables):
    folder, docs = tables
    mixed = STAGES[MIX](spark, docs, folder)
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(ids(docs)) - {703, 704}
    encoded = STAGES[ENCODE](spark, docs, folder)
    assert ids(encoded) == ids(docs)
    assert encoded.where("n_tokens = 0").count() == 2


@pytest.mark.parametrize("stage", STAGES)
def test_no_documents(spark, tables, stage):
    folder, docs = tables
    assert STAGES[stage](spark, docs.limit(0), folder).count() == 0


def test_run_applies_all_stages(spark, tables):
    folder, docs = tables
    got = corpus_pipeline.run(spark, folder).collect()
    found = {r.doc_id for r in got}
    assert found and not found & {1, 703, 704, *range(0, 600, 3)}
    assert all(r.n_tokens > 0 for r in got)
