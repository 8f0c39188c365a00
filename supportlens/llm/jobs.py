"""Ready-made jobs over a folder of tables: each takes (spark, source_dir) and returns a DataFrame.

The folder holds ``documents`` (doc_id, text), ``pages`` (page_id, url),
``embeddings`` (vec_id, embedding, label), ``benchmark`` (item_id, text) and
``labels`` (doc_id, toxic) as Parquet tables.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.llm import (
    byte_bpe, conversation_trie, decontaminate, embedding_duplicates, near_duplicates, personal_data, repeated_passages, secret_scan, source_mix, token_alignment, toxicity, url_filter, word_model,
)
from supportlens.llm.shared import new_folder, stored

#: Which sites and sections the crawl takes.
SITE_RULES = (
    url_filter.prefix_rule("allow", "org", "/"),
    url_filter.prefix_rule("block", "example.org", "/es/"),
    url_filter.prefix_rule("block", "example.org", "/en/1"),
    url_filter.prefix_rule("allow", "com", "/fr/"),
    url_filter.prefix_rule("block", "com", "/de/"),
)

#: A text is taken as toxic from this score.
TOXIC_SCORE = 0.3


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    """(kind, start, end) spans as text."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _span_report(found: DataFrame, spans: str, kinds: Sequence[str]) -> DataFrame:
    """Counts of the given kinds, a digest of their spans, and all spans."""
    own = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    found_kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(found_kinds) - F.size(F.array_remove(found_kinds, k))).cast("bigint").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(_listed(own), 256).alias("base_sha256"), _listed(F.col(spans)).alias("spans"))


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the crawl takes each page, and by which rule."""
    pages = table(spark, source_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "junk_glob")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document, with a ledger of this run's own."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs, new_folder(spark, "secret-ledger"))
    return _span_report(found, "secrets", ("assign", "access", "hex"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text decoded from them."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_texts(docs, tokenizer_file()).select("doc_id", "token_ids")
    decoded = encoded.withColumn("decoded", byte_bpe.decode_ids(F.col("token_ids"), tokenizer_file()))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of nearly equal documents."""
    return near_duplicates.near_duplicates(table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontaminate.find_contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """How predictable every document is to a model trained on all of them."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return word_model.score_texts(docs, word_model.train(docs)).drop("text")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return _span_report(personal_data.find_personal_data(docs), "personal_data", tuple(personal_data.PATTERNS))


def held_out(id: str = "doc_id") -> Column:
    """A quarter of the ids, whose labels are kept for tests."""
    return F.crc32(F.col(id).cast("string")) % 4 == 2


def toxicity_index(spark: SparkSession, source_dir: str) -> toxicity.NeighbourIndex:
    """Examples from the labelled documents that are not held out."""
    labels = table(spark, source_dir, "labels").where(~held_out())
    return toxicity.learn(table(spark, source_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How toxic every document is, with the labelled examples that say so."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_index(spark, source_dir))
    predicted = (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), predicted, "evidence")


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of nearly equal vectors of one label."""
    return embedding_duplicates.embedding_duplicates(table(spark, source_dir, "embeddings"))


def document_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of documents that other documents have too."""
    return repeated_passages.repeated_passages(table(spark, source_dir, "documents"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources to target weights takes."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "source")
    placed = source_mix.placed_documents(docs)
    taken = source_mix.mix_sources(placed).groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
    # Documents without words start where the next one does.
    with_words = placed.filter("size > 0").join(taken, ["source_no", "start"], "left")
    rows = with_words.unionByName(placed.filter("size = 0").withColumn("taken", F.lit(0).cast("bigint")))
    return rows.select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def document_token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual their pairs are."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align_documents(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "token-links")
    rated = token_alignment.rate_links(aligned, token_alignment.pair_counts(aligned))
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return aligned.join(rated, "row", "left").select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", *sums, "groups_sha256")


def shared_conversation_starts(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every beginning that conversations share, what reading it once saves, and a digest of those that end there."""
    trie = conversation_trie.conversation_trie(turns, conversations)
    digests = conversation_trie.member_digests(trie.ends)
    ends = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").select(*trie.nodes.columns, ends)
