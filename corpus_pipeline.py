"""From raw documents to packed token files, one written table per stage.

Each stage takes (spark, docs, base_dir) and returns a DataFrame. ``run`` writes every stage's result and
reads it back as the next one's documents, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.decontamination import without_benchmark_items
from streamtally.llm.jaccard_join import near_duplicates
from streamtally.llm.jobs import END_OF_TEXT, default_tokenizer
from streamtally.llm.mixing import mixed_documents
from streamtally.llm.token_files import document_tokens, write_token_files
from streamtally.llm.toxicity import fit_toxicity, held_out, with_toxicity
from streamtally.session import new_run_dir
from streamtally.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that score below 0.3; the model learns from the labelled ones among them."""
    model = fit_toxicity(docs, spark.read.parquet(table_path(base_dir, "labels")).where(~held_out()))
    path = new_run_dir(spark, "corpus-toxicity")
    with_toxicity(docs, model).select("document", "score").write.parquet(path)
    scored = spark.read.parquet(path)
    kept = scored.where("score < 0.3").select("document.*")
    # An id goes with all its rows. Texts are shuffled for that only if some id has toxic and other texts.
    mixed = scored.groupBy(F.col("document.doc_id").alias("_id")).agg(F.min("score").alias("_least"), F.max("score").alias("_most"))
    mixed = mixed.where("_least < 0.3 and _most >= 0.3").select("_id")
    return kept if mixed.isEmpty() else kept.join(mixed, kept["doc_id"].eqNullSafe(mixed["_id"]), "left_anti")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    groups = near_duplicates(docs).where("doc_id != component_id").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(groups, docs["doc_id"] == groups["_id"], "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_benchmark_items(docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document's place in the packed token files."""
    path = new_run_dir(spark, "corpus-tokens")
    write_token_files(docs, path, default_tokenizer(), END_OF_TEXT)
    return document_tokens(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
