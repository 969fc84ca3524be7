"""Predefined queries over the corpus tables. Each takes a Spark session and the directory containing the tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    lower,
    size,
)

from hearthline.llm import quality
from hearthline.llm.decontamination import find_contamination
from hearthline.llm.exact_dedup import find_exact_duplicates
from hearthline.llm.jaccard_join import find_jaccard_components
from hearthline.llm.language_id import fit_text_classifier, identify_languages
from hearthline.llm.language_model import train_language_model
from hearthline.llm.license_rules import BASE_RULES, RULES
from hearthline.llm.licenses import format_labels, scan_licenses
from hearthline.llm.lm_scoring import score_documents
from hearthline.llm.mixing import fit_mixture
from hearthline.llm.tables import read_benchmark, read_documents, read_labels
from hearthline.llm.token_shards import write_token_shards
from hearthline.llm.vocabulary import load_vocabulary
from hearthline.llm.word_counts import count_words
from hearthline.settings import new_work_dir

# English gets twice the weight of any other language in the training mixture.
LANGUAGE_WEIGHTS = {"en": 2.0}


def held_out(num_folds: int, fold: int) -> Column:
    """Return a boolean column marking the holdout fold, assigned by the CRC-32 of ``doc_id`` cast to a string.

    Rows with a null ``doc_id`` are always held out.
    """
    is_in_fold = crc32(col("doc_id").cast("string")) % num_folds == fold
    return coalesce(is_in_fold, lit(True)).alias("held_out")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of the three base phrases.

    Base phrases always contribute to the counts and labels, even when a more specific rule suppresses them;
    ``resolved_labels`` covers only unsuppressed detections. ``score`` is the highest confidence among those, or 0 if
    there are none.
    """
    base_priorities = [RULES.index(rule) for rule in BASE_RULES]
    scanned = scan_licenses(read_documents(spark, data_dir)).withColumns(
        {
            "base": F.filter(
                "detections",
                lambda detection: detection["priority"].isin(base_priorities),
            ),
            "standing": F.filter(
                "detections", lambda detection: ~detection["suppressed"]
            ),
        }
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        format_labels(col("base")).alias("base_labels"),
        format_labels(concat("base", "standing")).alias("labels"),
        coalesce(array_max("standing.confidence"), lit(0.0)).alias("score"),
        format_labels(col("standing")).alias("resolved_labels"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and attention models trained on six of seven folds."""
    documents = read_documents(spark, data_dir)
    training_df = documents.filter(~held_out(7, 2))
    counts = count_words(training_df)
    scores = score_documents(
        documents, train_language_model(training_df, counts, load_vocabulary()), counts
    )
    train_tokens = lit(counts.total).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out(7, 2),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items that appear in documents, with the position and edit distance of each match."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a 90% Jaccard similarity threshold on three-word shingles."""
    return find_jaccard_components(read_documents(spark, data_dir), n=3, min_percent=90)


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each language its target share of the training tokens."""
    documents = read_documents(spark, data_dir)
    classifier = fit_text_classifier(documents, "lang")
    return fit_mixture(
        documents, classifier, load_vocabulary(), LANGUAGE_WEIGHTS, other_weight=1.0
    ).plan()


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards to the shared work directory and list the sequences they contain."""
    return write_token_shards(
        read_documents(spark, data_dir),
        load_vocabulary(),
        new_work_dir(spark, "token-shards"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, holding out one of five label folds from training."""
    documents = read_documents(spark, data_dir)
    model = quality.fit_quality_model(
        documents, read_labels(spark, data_dir).filter(~held_out(5, 0))
    )
    predicted = (
        (col("score") >= quality.QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    scores = quality.score_quality(documents, model)
    return scores.select(
        "doc_id",
        held_out(5, 0),
        "score",
        predicted,
        "n_passages",
        "key_word",
        "key_attention",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the size of its exact-duplicate group and the ID of the document to keep."""
    groups = find_exact_duplicates(read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    documents = read_documents(spark, data_dir)
    model = fit_text_classifier(documents.filter(~held_out(4, 2)), "lang")
    return identify_languages(documents, model).select(
        "doc_id", held_out(4, 2), "lang_pred", "score", "rejected"
    )
