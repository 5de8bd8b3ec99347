"""Turn a corpus of documents into training sequences, stage by stage.

Toxic documents go, one document of each group of near-duplicates stays,
documents with benchmark passages go, personal data gets pseudonyms, and what is
left is packed into sequences.  Every stage reads what the one before it wrote:

    from corpus_pipeline import run
    sequences = run(spark, "s3a://bucket/tables")

The folder holds `documents`, `labels` and `benchmark` as Parquet tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeport.llm import decontamination, packing, pseudonyms, similarity_join, token_counts, toxicity
from lakeport.session import fresh_dir


def with_columns_apart(docs: DataFrame, names: set[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `step` makes of docs, with docs' columns only; those named like the step's own `names` are kept safe."""
    apart = {c: f"__own_{c}" for c in docs.columns if c.lower() in names}
    made = step(docs.withColumnsRenamed(apart))
    return made.select(*[F.col(f"`{apart.get(c, c)}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with a toxicity score below 0.7, by a model trained on the labelled ones."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~toxicity.held_out())
    return with_columns_apart(docs, {"score"}, lambda df: toxicity.score_toxicity(df, model).where("score < 0.7"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest id, of each group linked by five-word shingles at a similarity of 0.8.

    Of repeated rows one stays.  Texts without words are alike only if the
    whole row's id and text are.
    """
    found = similarity_join.similar_texts(docs, "doc_id")
    first = found.groupBy(F.coalesce("class", "row_key")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("__row"))
    kept = docs.withColumn("__row", F.xxhash64("doc_id", F.col("text").cast("string"))).join(first.select("__row"), "__row", "left_semi")
    return kept.dropDuplicates(["__row"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without a passage of ten words of any benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return with_columns_apart(docs, {"n_words", "hits", "items"}, lambda df: decontamination.find_benchmark_passages(df, items).where(F.size("hits") == 0))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    return with_columns_apart(docs, {"pii"}, lambda df: pseudonyms.replace_personal_data(df, pseudonyms.session_key(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of up to 4096 token ids, with the documents in them."""
    return packing.pack_texts(docs, "doc_id", token_counts.model_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("personal data", hide_personal_data),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result for the folder's documents; each stage's is written to the shared folder."""
    path = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
