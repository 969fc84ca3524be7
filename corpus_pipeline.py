"""Pipeline from raw documents to token shards in training order.

Every stage takes a session, the output of the previous stage, and the directory of the corpus tables. Its result is
materialized as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor only reruns active tasks.
Each stage handles nulls, empty texts, duplicate rows and empty tables as its underlying operator does, and all but
the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthline.llm.decontamination import remove_contaminated
from hearthline.llm.jaccard_join import remove_near_duplicates
from hearthline.llm.language_id import fit_text_classifier
from hearthline.llm.mixing import fit_mixture
from hearthline.llm.quality import fit_quality_model, filter_quality_documents
from hearthline.llm.queries import LANGUAGE_WEIGHTS
from hearthline.llm.tables import (
    read_benchmark,
    read_documents,
    read_labels,
    materialize_parquet,
)
from hearthline.llm.token_shards import write_token_shards
from hearthline.llm.vocabulary import load_vocabulary
from hearthline.settings import new_work_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. If no document is labelled, all are kept."""
    return filter_quality_documents(
        docs, fit_quality_model(docs, read_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles). Empty texts are kept."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item. If the benchmark is empty, all are kept."""
    return remove_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each language gets its target share of the input token count.

    If fewer than two languages are labelled, every document is kept exactly once.
    """
    classifier = fit_text_classifier(docs, "lang")
    return fit_mixture(
        docs, classifier, load_vocabulary(), LANGUAGE_WEIGHTS, other_weight=1.0
    ).resample(docs)


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, as token ids to the shared directory, and return the sequence index."""
    return write_token_shards(
        docs, load_vocabulary(), new_work_dir(spark, "token-shards")
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_to_targets),
    ("token_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, and return the index of the written sequences."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs
