"""Every operator keeps columns it does not know, whatever their names, and takes empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epipanel.llm.byte_bpe import decode, encode
from epipanel.llm.decontamination import benchmark_overlap
from epipanel.llm.html_template import main_texts
from epipanel.llm.mixing import mix_sources
from epipanel.llm.near_duplicates import near_duplicate_groups
from epipanel.llm.neighbours import nearest_vectors
from epipanel.llm.quotations import link_quotations
from epipanel.llm.repetition import repetition_rules
from epipanel.llm.resampling import resample
from epipanel.llm.substring_dedup import remove_repeated_passages
from epipanel.llm.toxicity import fit_toxicity, toxicity_scores
from epipanel.llm.url_filters import segment_names, url_verdicts

# Made-up rows with whatever columns any of the operators reads.
ROW = "doc_id long, page_id long, vec_id long, item_id long, message_id long, sent long, toxic int, text string, url string, html string, source string, embedding array<float>"
ROWS = [(i, i, i, i, i, i, i % 2, f"some text {i} of words " * 5, f"http://a.example/{i}", f"<p>text {i}", "s", [1.0, float(i)]) for i in range(12)]
# Names that code inside the operators could use as well.
CLASHES = [
    "weight", "fixed", "row", "host0", "_row", "_host", "_fixed", "_names", "_bundle", "_words", "_text", "_key", "_id", "_size", "_source", "_order",
    "token", "bucket", "share", "block", "place", "size0", "group", "others", "words", "names", "first", "digest", "count", "hash", "part", "at", "level",
]
RANKS = {bytes([i]): i for i in range(256)}
KEEPING = {
    "url verdicts": lambda df: url_verdicts(df, df),
    "page texts": main_texts,
    "repeated passages": remove_repeated_passages,
    "tokens": lambda df: decode(encode(df, RANKS), RANKS),
    "toxicity": lambda df: toxicity_scores(df, fit_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic"))),
    "mix": lambda df: mix_sources(df.withColumns({"size": F.lit(5).cast("long"), "order": F.col("doc_id"), "sources": F.array("source")}), {"s": 30}),
}
OTHERS = {
    "repetition": repetition_rules,
    "near duplicates": near_duplicate_groups,
    "neighbours": lambda df: nearest_vectors(df, df),
    "conversations": link_quotations,
    "benchmark": lambda df: benchmark_overlap(df, df),
    "sample": lambda df: resample(df, df),
    "names": lambda df: segment_names(df.select(F.col("source").alias("name")), df, ["s"]),
}


@pytest.mark.parametrize("name", [*KEEPING, *OTHERS])
def test_other_columns_are_kept_and_harmless(spark, name):
    df = spark.createDataFrame(ROWS, ROW).withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in CLASHES})
    found = (KEEPING | OTHERS)[name](df).collect()
    assert len(found) >= (1 if name == "names" else 12)
    if name in KEEPING:
        assert all(r[c] == f"{c}{r['doc_id']}" for r in found for c in CLASHES)


@pytest.mark.parametrize("name", [*KEEPING, *OTHERS])
def test_empty_tables_give_empty_results(spark, name):
    if name == "toxicity":
        pytest.skip("nothing can be learnt from no labels")
    assert (KEEPING | OTHERS)[name](spark.createDataFrame([], ROW)).collect() == []
