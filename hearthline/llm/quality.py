"""Document quality classifier that uses attention pooling over all passages of a document.

The model is trained on a bounded sample of labelled documents. Inference requires no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from hearthline.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from hearthline.llm.fitting import collect_training_sample
from hearthline.llm.gated_attention import GatedAttention, fit_gated_attention
from hearthline.llm.passages import NUM_FEATURES, extract_passage_features
from hearthline.llm.tables import doc_id
from hearthline.llm.texts import split_into_blocks, make_text_udf
from hearthline.scaling.joins import disable_broadcast

# Minimum score for a high-quality document. Set below 0.5 because false negatives cost more than false positives.
QUALITY_THRESHOLD = 0.3
MAX_TRAINING_DOCUMENTS = 8000
MAX_TRAINING_BYTES = 16 << 20


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_documents: int = MAX_TRAINING_DOCUMENTS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> GatedAttention:
    """Fit the model to ``labels`` (``doc_id``, ``quality`` 0 or 1) on a sample capped by document count and bytes.

    Null labels and labels with no matching document are ignored. Duplicate labels are deduplicated, and conflicting
    labels are both kept. If there are no valid labels, the model scores every text 0.5.
    """
    valid_labels = labels.select(
        doc_id(), col("quality").cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    # Labels may cover far more documents than the input, so drop unmatched labels before applying the sample limit.
    matched_labels = valid_labels.distinct().join(
        disable_broadcast(documents.select(doc_id()).distinct()), "doc_id"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "label").limit(
        max_training_documents
    )
    training_df = documents.select(doc_id(), "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    texts, targets = collect_training_sample(
        training_df, max_training_bytes, balanced=False
    )

    blocks = [
        extract_passage_features(texts[rows]) for rows in split_into_blocks(texts)
    ]
    features = np.vstack(
        [np.empty((0, NUM_FEATURES), np.float32), *(block.features for block in blocks)]
    )
    passage_counts = np.concatenate(
        [np.empty(0, np.int64), *(np.diff(block.offsets) for block in blocks)]
    )
    del texts, blocks
    pa.default_memory_pool().release_unused()
    return fit_gated_attention(
        features, lengths_to_offsets(passage_counts), np.array(targets, np.float64)
    )


def score_quality(documents: DataFrame, model: GatedAttention) -> DataFrame:
    """Return ``doc_id``, ``score``, ``n_passages``, ``key_word`` and ``key_attention`` for each input row.

    ``score`` is the probability that the document is high quality, based on all its passages. The passage with the
    highest attention (the first on a tie) starts at word index ``key_word`` and has attention weight
    ``key_attention``. A null or empty text is scored as one empty passage. A null ``doc_id`` is passed through,
    duplicate rows get identical results, and empty input returns no rows.
    """
    return documents.select(
        doc_id(), _quality_score_column(model).alias("judgement")
    ).select("doc_id", "judgement.*")


def filter_quality_documents(
    documents: DataFrame, model: GatedAttention, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose :func:`score_quality` score is at least ``threshold``, preserving all columns."""
    return documents.filter(_quality_score_column(model)["score"] >= threshold)


def _quality_score_column(model: GatedAttention) -> Column:
    def score_batch(texts: pa.StringArray) -> pa.Array:
        features, offsets, first_words = extract_passage_features(texts)
        prediction = model.judge(features, offsets)
        top_passages = np.lexsort(
            (-prediction.attention, offsets_to_segment_ids(offsets))
        )[offsets[:-1]]
        columns = [
            prediction.scores,
            np.diff(offsets),
            first_words[top_passages],
            prediction.attention[top_passages],
        ]
        return pa.StructArray.from_arrays(
            columns, ["score", "n_passages", "key_word", "key_attention"]
        )

    return make_text_udf(
        score_batch,
        "score double, n_passages long, key_word long, key_attention double",
    )("text")
