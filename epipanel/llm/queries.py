"""Ready-made jobs: each applies one operator to a whole table in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.byte_bpe import decode, default_vocabulary, encode, read_ranks
from epipanel.llm.decontamination import benchmark_overlap
from epipanel.llm.html_template import main_texts
from epipanel.llm.mixing import mix_sources, weighted_targets
from epipanel.llm.near_duplicates import near_duplicate_groups
from epipanel.llm.neighbours import nearest_vectors
from epipanel.llm.repetition import repetition_rules
from epipanel.llm.resampling import resample
from epipanel.llm.substring_dedup import remove_repeated_passages
from epipanel.llm.tables import written
from epipanel.llm.toxicity import fit_toxicity, toxicity_scores
from epipanel.llm.url_filters import url_verdicts
from epipanel.llm.whitening import fit_whitening, on_grid, whitened
from epipanel.sources.files import read_table


def count_words(text: str) -> Column:
    """Words of a text column; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by near-duplicate links and mark the one to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many of them repeat an earlier document, and a digest of the rest."""
    left = remove_repeated_passages(read_table(spark, folder, "documents"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts on how much every document repeats itself."""
    return repetition_rules(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that sources, weighed 5, 2, 1 in turn, make up one and a half times the corpus."""
    docs = read_table(spark, folder, "documents").select(
        F.col("doc_id").cast("long"), "source", count_words("text").alias("size"),
        F.xxhash64(F.lit(1), "doc_id", "text").alias("order"), F.array("source").alias("sources"),
    )
    docs = written(docs, "document-sizes")
    sizes = {r["source"]: r["size"] for r in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = weighted_targets(sizes)
    mixed = mix_sources(docs, {s: round(t) for s, t in targets.items()})
    by_source = spark.createDataFrame(
        [(s, sizes[s], t) for s, t in targets.items()], "_source string, source_size long, target double"
    )
    # One row per source.
    return mixed.join(F.broadcast(by_source), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a classifier that never sees the held-out fifth of the labels."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, read_table(spark, folder, "labels"), usable=~held_out)
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to token ids, decode the ids again, and return digests of both."""
    ranks = read_ranks(default_vocabulary())
    tokens = encode(read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text"), ranks)
    # Written in between, so that a task never runs both kinds of Python workers.
    texts = decode(written(tokens.select("doc_id", "ids"), "token-ids"), ranks)
    return texts.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages").select(F.col("page_id").cast("long"), "url", "html")
    return main_texts(pages).withColumn("n_chars", F.length("text").cast("long"))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page; the texts of all pages say how common words are."""
    pages = read_table(spark, folder, "pages")
    markup = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
    texts = pages.select(F.regexp_replace("html", markup, " ").alias("text"))
    return url_verdicts(pages.select(F.col("page_id").cast("long"), "url"), texts).select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    return benchmark_overlap(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, favouring those whose words are common in the benchmark."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 32 directions of largest variance, each scaled to variance one."""
    vectors = on_grid(read_table(spark, folder, "embeddings"))
    fitted = fit_whitening(vectors)
    shares = F.array(*[F.lit(float(x)) for x in fitted.explained]).cast("array<double>")
    return whitened(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"),
        F.col("deviation").cast("long"), "whitened", F.get(shares, F.col("at")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
