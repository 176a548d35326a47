"""The named jobs over a data folder: each reads its tables, applies one operator and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.decontamination import find_benchmark_items
from streamtally.llm.exact_dedup import exact_duplicates
from streamtally.llm.html_extraction import extract_main_text
from streamtally.llm.jaccard_join import near_duplicates
from streamtally.llm.mixing import mix_sources
from streamtally.llm.periodic_runs import collapse_periodic_runs
from streamtally.llm.substring_dedup import remove_repeated_passages
from streamtally.llm.suffix_dedup import remove_repeated_strings
from streamtally.llm.token_files import document_tokens, write_token_files
from streamtally.llm.toxicity import fit_toxicity, held_out, score_toxicity
from streamtally.session import new_run_dir
from streamtally.sources.tables import table_path

END_OF_TEXT = 2


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def passage_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once passages of 13 or more words seen earlier are removed."""
    kept = remove_repeated_passages(_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def string_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once strings of 100 or more bytes seen earlier are removed."""
    kept = remove_repeated_strings(_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def exact_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the copy of its text that stays."""
    return exact_duplicates(_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    return find_benchmark_items(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes, with sources weighing 5, 2 and 1."""
    documents, _ = mix_sources(_table(spark, base_dir, "documents"))
    return documents.select("doc_id", "size", "source_size", "target", "taken")


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in the packed token files written for this run, read back from them."""
    path = new_run_dir(spark, "token-files")
    write_token_files(_table(spark, base_dir, "documents"), path, default_tokenizer(), END_OF_TEXT)
    return document_tokens(spark, path)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that aren't held out."""
    labels = _table(spark, base_dir, "labels").where(~held_out())
    model = fit_toxicity(_table(spark, base_dir, "documents"), labels)
    scored = score_toxicity(_table(spark, base_dir, "documents"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of texts that share at least 90% of their three-word shingles."""
    return near_duplicates(_table(spark, base_dir, "documents"), width=3, percent=90)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, base_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def run_digest(documents: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the longest one, and digests of all runs and of the text without repeats."""
    found = collapse_periodic_runs(documents)
    negated = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.withColumn("longest", F.array_max(negated)).withColumn("lines", F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
