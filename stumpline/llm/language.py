"""Identify languages by cross-parsing entropy (Ziv and Merhav, 1993).

A text is split into the longest phrases that occur in a sample of each language. Fewer phrases
indicate a closer match. Larger samples produce longer matches by chance, so the cost of each
phrase includes the bits needed to encode an offset into the sample.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from stumpline.llm.batches import BatchFunction, Words, flatten_strings, apply_text_udf
from stumpline.llm.columns import text_or_empty, with_struct_fields
from stumpline.llm.examples import sampling_key, presample_filter
from stumpline.llm.suffix_automaton import SEPARATOR, PhraseParser, SuffixAutomaton
from stumpline.operators.ranking import top_n_per_group
from stumpline.sources.datasets import create_local_df

UNDETERMINED = "und"

# Match up to 256 characters of a line, from a letter to the end of a word.
_PASSAGE_PATTERN = r"\p{L}.{0,223}\S{0,32}"
_PHRASE_LENGTH_BITS = 4
# Each parser uses about 10 MB. A task caches this many and rebuilds the rest for each batch.
_PARSER_CACHE_SIZE = 8


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one suffix automaton per language sample."""

    automata: dict[str, SuffixAutomaton]

    def identifier(self) -> BatchFunction:
        """Return a batch function that maps texts to structs of ``lang_pred`` and ``score``."""
        languages = sorted(self.automata)
        parser_cache = {
            lang: PhraseParser(self.automata[lang])
            for lang in languages[:_PARSER_CACHE_SIZE]
        }

        def identify(texts: pa.Array) -> pa.Array:
            stream, offsets = to_letter_stream(texts)
            lengths = np.diff(offsets) - 1
            # The last row is the baseline for unknown languages: the text encoded as raw bytes.
            bits = np.tile(8.0 * lengths, (len(languages) + 1, 1))
            for row, lang in enumerate(languages):
                phrase_bits = (
                    np.log2(self.automata[lang].sample_bytes + 1) + _PHRASE_LENGTH_BITS
                )
                parser = parser_cache.get(lang) or PhraseParser(self.automata[lang])
                bits[row] = parser.phrase_counts(stream, offsets) * phrase_bits
            best_idx = bits[: max(len(languages), 1)].argmin(axis=0)
            posterior = np.exp2(
                -bits[best_idx, np.arange(len(best_idx))] - np.logaddexp2.reduce(-bits)
            )
            can_predict = (lengths > 0) & bool(languages)
            lang_pred = pa.array([*languages, UNDETERMINED]).take(
                np.where(can_predict, best_idx, len(languages))
            )
            score = pa.array(np.where(can_predict, np.minimum(posterior, 1.0), 0.0))
            return pa.StructArray.from_arrays(
                [lang_pred, score], ["lang_pred", "score"]
            )

        return identify


def fit_language_model(
    documents: DataFrame, max_passages: int = 600, max_languages: int = 256
) -> LanguageModel:
    """Fit each non-null ``lang`` on at most ``max_passages`` passages of up to 256 characters.

    Up to ``max_passages`` documents per language are sampled by a hash of their id. Their passages
    are taken round-robin in hash order, so long documents don't dominate. A language whose texts
    contain no letters is skipped. Raises ``ValueError`` if there are more than ``max_languages``.
    """
    labelled = documents.filter(col("lang").isNotNull()).select(
        "doc_id", col("lang").cast("string"), text_or_empty().alias("text")
    )
    id_counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("doc_id"))
        .take(max_languages + 1)
    )
    if len(id_counts) > max_languages:
        raise ValueError(f"The documents name more than {max_languages} languages")
    id_counts_df = create_local_df(
        documents.sparkSession, id_counts, "lang string, ids long"
    )
    presampled = labelled.join(broadcast(id_counts_df), "lang").filter(
        presample_filter(max_passages, col("ids"))
    )
    sampled = top_n_per_group(
        presampled, ["lang"], [sampling_key(), "text"], max_passages
    )

    passages = regexp_extract_all(make_valid_utf8("text"), lit(_PASSAGE_PATTERN), 0)
    shuffled = sort_array(
        transform(passages, lambda text: struct(xxhash64(text), text))
    )
    candidate_passages = (
        sampled.select(
            "lang", posexplode(shuffled.cast("array<struct<hash:long,text:string>>"))
        )
        .groupBy("lang", "col.hash", "col.text")
        .agg(F.min("pos").alias("turn"))
    )
    samples = (
        top_n_per_group(candidate_passages, ["lang"], ["turn", "hash"], max_passages)
        .groupBy("lang")
        .agg(array_join(sort_array(collect_list("text")), " ").alias("sample"))
        .collect()
    )
    return LanguageModel({row.lang: _build_automaton(row.sample) for row in samples})


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language that encodes the text in the fewest bits, and ``score``.

    The score is that language's posterior probability among all fitted languages and an
    unknown-language baseline. Ties are broken alphabetically. Texts without letters get ``und``
    and a score of 0, as do all texts if the model is empty. No shuffle is required.
    """
    return with_struct_fields(documents, _predict_language(model))


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents with a language score of at least ``min_score``, without adding columns.

    If the model has no languages, all documents are kept.
    """
    if not model.automata:
        return documents
    return documents.filter(_predict_language(model)["score"] >= min_score)


def to_letter_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise and concatenate the texts, returning a byte stream and their offsets in it.

    Only runs of letters are kept, each lowercased and prefixed with a space. Every text ends with
    a separator.
    """
    words = Words.of(texts)
    lowercase = pc.utf8_lower(words.vocabulary)
    letters = pc.ascii_rtrim(
        pc.replace_substring_regex(lowercase, r"(?:^|[^\pL\pM])\PL*", " "), " "
    )
    terminator, empty = (pa.scalar(text, letters.type) for text in (SEPARATOR, ""))
    return flatten_strings(
        pc.binary_join_element_wise(words.joined(letters), terminator, empty)
    )


def _predict_language(model: LanguageModel) -> Column:
    return apply_text_udf(model.identifier, "lang_pred string, score double")


def _build_automaton(sample: str) -> SuffixAutomaton:
    stream, _ = to_letter_stream(pa.array([sample]))
    return SuffixAutomaton.of(stream[:-1].tobytes())
