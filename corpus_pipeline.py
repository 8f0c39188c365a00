"""From raw documents to training tokens, one stage after the other.

Each stage takes (spark, docs, source_dir) and returns what it keeps; ``run``
writes each result as Parquet to the shared folder and passes it on, so a lost
executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.llm import byte_bpe, decontaminate, jobs, near_duplicates, secret_scan, toxicity
from supportlens.llm.shared import new_folder, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_index(spark, source_dir))
    return scored.where(F.col("toxicity") < jobs.TOXIC_SCORE).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    found = decontaminate.find_contamination(docs, jobs.table(spark, source_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind in brackets."""
    found = secret_scan.scan_secrets(docs, new_folder(spark, "secret-ledger"))
    masked = secret_scan.mask(F.col("text"), F.col("secrets"))
    kept = found.withColumn("text", masked)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' token ids."""
    encoded = byte_bpe.encode_texts(docs, jobs.tokenizer_file())
    return encoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = jobs.table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
