"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the session, the documents kept so far and the folder of the
other tables, and returns documents again; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.byte_bpe import decode, default_vocabulary, encode, read_ranks
from epipanel.llm.mixing import mix_sources, weighted_targets
from epipanel.llm.near_duplicates import near_duplicate_groups
from epipanel.llm.queries import count_words
from epipanel.llm.substring_dedup import remove_repeated_passages
from epipanel.llm.tables import written
from epipanel.llm.toxicity import fit_toxicity, toxicity_scores
from epipanel.sources.files import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't find likelier toxic than not."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity_scores(docs, model, "_toxicity").filter("_toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    kept = near_duplicate_groups(docs).filter("kept").select(F.col("row").alias("_row")).distinct()
    rows = docs.withColumn("_row", F.xxhash64(F.col("doc_id").cast("long"), "text"))
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those with nothing left go."""
    left = remove_repeated_passages(docs).filter("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    sized = docs.select(
        F.struct("*").alias("document"), "source", F.array("source").alias("sources"), count_words("text").alias("size"),
        F.xxhash64(F.lit(1), "doc_id", "text").alias("order"),
    )
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    mixed = mix_sources(sized, {s: round(t) for s, t in weighted_targets(sizes).items()})
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    return mixed.select("document", copies).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    ranks = read_ranks(default_vocabulary())
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    tokens = encode(docs.select("doc_id", "source", "text"), ranks).select("doc_id", "source", "ids", digest.alias("digest"))
    # Written in between, so that a task never runs both kinds of Python workers.
    texts = decode(written(tokens, "token-ids"), ranks)
    intact = F.sha2("decoded", 256) == F.col("digest")
    return texts.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"), intact.alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder, writing what each one keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
