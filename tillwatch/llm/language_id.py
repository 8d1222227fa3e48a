"""Word-level language identification, so that scores reflect the language mix of code-switched documents.

A conditional random field labels every word of a text from its affixes, character n-grams and
lexicon entry, and from its neighbours through learned transitions. A document's language is the
one with the largest expected fraction of its words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    isnotnull,
    lit,
    row_number,
)

from tillwatch.functions.numbers import hash_fraction
from tillwatch.llm.columns import unique_column_name, with_struct_fields
from tillwatch.llm.kernels.crf import WordTagger, tokenise_words, train_tagger
from tillwatch.llm.kernels.words import run_starts
from tillwatch.llm.tasks import map_texts

UNDETERMINED = "und"

_TAGGING_BLOCK_BYTES = 2 << 20
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageSettings:
    """Training samples at most ``sample_documents`` full texts per language and fails above ``max_languages``."""

    sample_documents: int = 600
    max_languages: int = 256
    steps: int = 150
    seed: int = 0


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """The learned ``languages`` and their tagger, which is ``None`` if no language was learned."""

    languages: tuple[str, ...]
    tagger: WordTagger | None

    def tag(
        self, texts: list[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each text's word start offsets, end offsets and per-word language probabilities."""
        words = tokenise_words(texts if self.tagger else [b""] * len(texts))
        posteriors = (
            self.tagger.posteriors(words) if len(words.starts) else np.zeros((0, 1))
        )
        for offset, (lo, hi) in zip(words.offsets, pairwise(words.bounds)):
            yield words.starts[lo:hi] - offset, words.ends[lo:hi] - offset, posteriors[
                lo:hi
            ]


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model on a bounded, hash-based sample, using only the ``text`` and ``lang`` columns.

    Rows with a null label or no letters are ignored, and texts are deduplicated within each language.
    """
    labelled = docs.select("lang", "text").filter(
        isnotnull("lang") & col("text").rlike(_LETTER)
    )
    counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(settings.max_languages + 1)
        .collect()
    )
    if len(counts) > settings.max_languages:
        raise ValueError(
            f"lang has more than max_languages = {settings.max_languages} values"
        )
    if not counts:
        return LanguageModel((), None)

    # Pre-filter to twice the target fraction, so the window ranks only a few rows per language for the exact sample.
    fractions = [
        lit(value)
        for lang, count in counts
        for value in (lang, 2 * settings.sample_documents / count)
    ]
    candidates = labelled.withColumn("draw", hash_fraction("text", lit(settings.seed)))
    candidates = candidates.filter(col("draw") < create_map(*fractions)[col("lang")])
    candidates = candidates.select("lang", "draw", "text").distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = (
        candidates.withColumn("rank", rank)
        .filter(col("rank") <= settings.sample_documents)
        .collect()
    )

    by_language = groupby(sorted(sample), lambda row: row.lang)
    corpora = {lang: "\n".join(row.text for row in rows) for lang, rows in by_language}
    corpora = {
        lang: text.encode()
        for lang, text in corpora.items()
        if any(map(str.isalpha, text))
    }
    tagger = (
        train_tagger(list(corpora.values()), settings.steps, settings.seed)
        if corpora
        else None
    )
    return LanguageModel(tuple(corpora), tagger)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the expected fraction of the text's words in that language.

    Only ``text`` is read, without truncation. Null texts and texts with no letters get ``und`` with score 0,
    as do all texts if the model has no languages. Ties go to the first language in alphabetical order.
    All rows are preserved, so empty input gives empty output, and other columns pass through unless their
    names collide with an output column.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, in which one learned language accounts for at least ``min_score`` of the words."""
    temp_col = unique_column_name(docs, "verdict")
    meets_threshold = (col(temp_col)["score"] > 0) & (
        col(temp_col)["score"] >= min_score
    )
    return (
        docs.withColumn(temp_col, _predict_language(docs, model))
        .filter(meets_threshold)
        .drop(temp_col)
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``spans``: each run of words with the same predicted ``lang``, from ``start`` to ``end`` (exclusive).

    Offsets are zero-based and measured in code points. A text without words has no spans.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def predict_spans(texts: list[bytes]) -> Iterator[list[tuple]]:
        for starts, ends, posteriors in model_bc.value.tag(texts):
            labels = posteriors.argmax(axis=1)
            runs = pairwise([*np.flatnonzero(run_starts(labels)), len(labels)])
            yield [
                (starts[lo], ends[hi - 1], model_bc.value.languages[labels[lo]])
                for lo, hi in runs
            ]

    return_type = "array<struct<start: long, end: long, lang: string>>"
    return docs.withColumn(
        "spans", map_texts("text", predict_spans, return_type, _TAGGING_BLOCK_BYTES)
    )


def _predict_language(docs: DataFrame, model: LanguageModel):
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: list[bytes]) -> Iterator[tuple[str, float]]:
        for text, (_, _, posteriors) in zip(texts, model_bc.value.tag(texts)):
            # Combining marks alone can form a word, so also require at least one letter.
            if len(posteriors) and any(map(str.isalpha, text.decode(errors="replace"))):
                scores = np.round(
                    np.ones(len(posteriors)).dot(posteriors) / len(posteriors), 9
                )
                yield model_bc.value.languages[scores.argmax()], scores.max()
            else:
                yield UNDETERMINED, 0.0

    return map_texts(
        "text", predict_batch, "lang_pred string, score double", _TAGGING_BLOCK_BYTES
    )
