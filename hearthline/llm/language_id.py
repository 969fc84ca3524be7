"""Language identification with a subword classifier, trained on a size-bounded sample and applied without a shuffle."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from hearthline.llm.fitting import collect_training_sample
from hearthline.llm.subword_classifier import SubwordClassifier, fit_subword_classifier
from hearthline.llm.tables import doc_id
from hearthline.llm.texts import make_text_udf

UNDETERMINED = "und"
MAX_TRAINING_BYTES = 8 << 20

_BLOCK_BYTES = 4 << 20


def fit_text_classifier(
    labelled: DataFrame,
    label: Column | str,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    precision: float = 0.99,
) -> SubwordClassifier:
    """Train a classifier to predict ``label`` from ``text``, on at most ``max_training_bytes`` split evenly by label.

    Rows with a null label are ignored. With no labelled rows, the model's only class is ``und``.
    """
    label = col(label) if isinstance(label, str) else label
    training_rows = labelled.select("text", label.cast("string").alias("label"))
    texts, labels = collect_training_sample(
        training_rows, max_training_bytes, balanced=True
    )
    if not labels:
        texts, labels = pa.array([""]), [UNDETERMINED]
    model = fit_subword_classifier(texts, labels, precision)
    pa.default_memory_pool().release_unused()
    return model


def identify_languages(documents: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred``, its ``score``, and ``rejected`` for each input row.

    ``score`` is a calibrated probability based on all words in the text, and ``rejected`` is true when it is below
    the model's confidence threshold. Ties go to the language that sorts first. If the text is null or has no letters,
    or the model was trained on no languages, the row is labelled ``und`` with score 0 and rejected. A null ``doc_id``
    is passed through, duplicate rows get identical results, and empty input gives an empty result.
    """

    def predict(texts: pa.StringArray) -> pa.Array:
        posteriors = model.posteriors(texts)
        predicted_labels = pa.array(model.labels).take(posteriors.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted_labels, pa.array(posteriors.max(axis=1))], ["lang", "score"]
        )

    top_prediction = make_text_udf(predict, "lang string, score double", _BLOCK_BYTES)(
        "text"
    )
    predictions = documents.select(
        doc_id(),
        col("text").rlike(r"\p{L}").alias("has_letter"),
        top_prediction.alias("best"),
    )
    is_identified = col("has_letter") & (col("best.lang") != UNDETERMINED)
    score = when(is_identified, col("best.score")).otherwise(0.0)
    return predictions.select(
        "doc_id",
        when(is_identified, col("best.lang"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        score.alias("score"),
        (score < model.threshold).alias("rejected"),
    )
