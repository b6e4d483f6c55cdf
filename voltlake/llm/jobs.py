"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, source_dir)``, reads ``<source_dir>/<table>.parquet``
in full and returns one row for each row of its table unless it says otherwise.
Texts are reported as digests, which are easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm import (
    byte_bpe, chat_format, exact_dedup, fill_middle, filter_audit, inner_product, link_trust, mixture, repeats, rule_ensemble, simhash, site_lines,
)
from voltlake.llm.common import SPACE
from voltlake.sources.tables import load

#: Verdicts on hosts and paths; the longest that fits a url decides.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Sources take these weights in turn, in code-point order.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE, MIX_MOST = 1.5, 2.0
#: A text is good from this quality score on.
GOOD = 0.7


def judge_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page by rules on its url, else by the trust its host gets over links."""
    return link_trust.judge_urls(load(spark, source_dir, "pages"), URL_RULES)


def top_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 largest inner products for every hundredth vector, over vectors in whole 1024ths."""
    rows = load(spark, source_dir, "embeddings")
    scaled = rows.select("vec_id", inner_product.whole_numbers(F.col("embedding")).alias("vector"))
    return inner_product.top_products(scaled, F.col("vec_id") % 100 == 0)


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of each document, with digests of its ids and of what they decode to."""
    return encode_texts(load(spark, source_dir, "documents"))


def encode_texts(docs: DataFrame) -> DataFrame:
    """Encode and decode every text with the vocabulary in TOKENIZER_DIR."""
    tokens = byte_bpe.read_ranks(docs.sparkSession, byte_bpe.vocabulary_path())
    return byte_bpe.digests(byte_bpe.decode(byte_bpe.encode(docs, tokens), tokens))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document, and the group it is linked to within 2 bits."""
    found = simhash.near_duplicates(load(spark, source_dir, "documents"))
    return found.select("doc_id", simhash.fingerprint_text().alias("fingerprint"), "component_id")


def clean_page_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The text of each page without lines that its host repeats on many pages."""
    return site_lines.clean_pages(load(spark, source_dir, "pages"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, set aside to test what was learned from the others."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of each document, learned from labels of documents that aren't held out."""
    scored = rule_ensemble.score_quality(load(spark, source_dir, "documents"), load(spark, source_dir, "labels"), is_held_out())
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 3, 1 and 2 in turn."""
    return mixture.mixed_words(load(spark, source_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MIX_MOST)


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that also occur elsewhere."""
    left = repeats.remove_repeats(load(spark, source_dir, "documents"), 200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return left.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, and how large the group is."""
    return exact_dedup.duplicate_groups(load(spark, source_dir, "documents"))


def rearrange_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Half of all documents with their middle at the end, and a digest of what each is restored to."""
    made = fill_middle.restored(fill_middle.fill_in_middle(load(spark, source_dir, "documents")))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read back turns and learned text, one row for each conversation."""
    made = chat_format.format_conversations(conversations).select(
        "conv_id", chat_format.formatted().alias("formatted"), chat_format.learned_text().alias("learned")
    )
    read = made.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def text_faults(text: Column) -> dict[str, Column]:
    """Filters on a single text by letter: too short, repetitive, shouting, or with symbols of code and markup."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals.cast("long") > 2 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def audit_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of five filters removes from each source, at every step of every order; E drops copies."""
    faults = text_faults(F.col("text"))
    labels = load(spark, source_dir, "labels")
    tags = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    source = F.coalesce(F.col("source"), F.lit(""))
    counts = filter_audit.count_fails(load(spark, source_dir, "documents"), list(faults.values()), labels, tags, source)
    return filter_audit.audit_orders(counts, [*faults, "E"], list(tags))
