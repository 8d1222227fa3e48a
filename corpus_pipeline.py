"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last preserve their input columns, including any extra ones. Null and duplicate ids
are passed through, and every stage accepts an empty DataFrame.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.jaccard_join import drop_near_duplicates
from tillwatch.llm.language_id import filter_by_language_score, train_language_model
from tillwatch.llm.line_dedup import without_frequent_lines
from tillwatch.llm.queries import read_corpus_table, is_held_out, packing_plan
from tillwatch.sources.scratch import Workspace, materialize

_log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no known language covering 40% of their words.

    A document does not need a ``lang`` label to be kept. If there are no labels to train on, languages
    cannot be scored: a warning is logged and only texts without letters are dropped.
    """
    model = train_language_model(docs.filter(~is_held_out()))
    if model.languages:
        return filter_by_language_score(docs, model)
    _log.warning(
        "no document has a lang to learn from, so none is rejected for its language"
    )
    return docs.filter(col("text").rlike(r"\p{L}"))


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in at least three documents and recompute ``n_chars``.

    Rows left with null, empty or whitespace-only text are dropped so that emptied duplicates are not packed.
    """
    cleaned_df = without_frequent_lines(docs).filter(col("text").rlike(r"\S"))
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact and near duplicates, choosing the smallest id."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into 2,048-token sequences. Null or empty text yields only the end-of-text token."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared scratch directory and reading it back."""
    *filter_stages, (_, final_stage) = STAGES
    with Workspace() as workspace:
        docs, previous_outputs = read_corpus_table(spark, sf_dir, "documents"), []
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.discard(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir))
