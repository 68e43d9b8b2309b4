"""Language identification for web pages from their text, markup, URL and related pages.

The posterior of a language is the product of four factors: the likelihood of the visible text,
the likelihood of the page's declared language, a weight for the country-code suffix, and a prior
from the other pages on the host. That prior is smoothed hierarchically towards the other hosts of
the domain, the other domains of the suffix and then all other suffixes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_repeat,
    coalesce,
    col,
    create_map,
    exp,
    get,
    greatest,
    lit,
    log,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from delaycast.functions.columns import ColumnOrName, evaluate_once
from delaycast.functions.learning import array_argmax
from delaycast.llm.blocks import TextBlock, count_slots, map_texts
from delaycast.llm.corpus import settle, sanitize_text
from delaycast.llm.markup import (
    extract_declared_language,
    primary_language,
    extract_visible_text,
)
from delaycast.llm.url_filter import extract_host_and_path
from delaycast.operators.arrays import to_list_array
from delaycast.operators.joins import lookup_join
from delaycast.plans.lineage import materialize

# Country-code TLDs and their likely languages.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "be": "nl fr",
    "br": "pt",
    "ca": "en fr",
    "ch": "de fr it",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}
_SUFFIX_ODDS = 8.0
# Matches the registrable domain, whose suffix may have two labels as in co.uk.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_PRIOR_LEVELS = ("everything", "suffix", "domain", "host")

_SLOT_BITS = 16
_SMOOTHING = 0.05
_LETTER_LOOKUP = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint32)
_LETTER_LOOKUP[
    (_LETTER_LOOKUP < ord("a")) | (_LETTER_LOOKUP > ord("z")) & (_LETTER_LOOKUP < 128)
] = 0
# Prior for the declaration rates: a pseudo-count of pages and the fraction declared correctly.
_DECLARATION_PRIOR_STRENGTH = 10.0
_DECLARATION_PRIOR_ACCURACY = 0.8


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed byte trigrams for each language (256 KB per language)."""

    languages: list[str]
    log_chances: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, language_col: str = "lang", text_col: str = "text"
    ) -> "LanguageModel":
        """Fit the model on all texts with a language tag, using its primary subtag (en for en-GB)."""
        labelled = docs.select(
            primary_language(docs[language_col]).alias("language"),
            sanitize_text(docs[text_col]).alias("text"),
        ).filter("language IS NOT NULL")
        # Safe to collect: tags have two or three letters, which bounds their cardinality.
        languages = sorted(
            row.language for row in labelled.select("language").distinct().collect()
        )
        if not languages:
            return cls([], np.zeros((0, 1 << _SLOT_BITS), np.float32))

        def compute_language_slots(batch: pa.RecordBatch) -> np.ndarray:
            slots, _, offsets = _hash_trigrams(batch["text"])
            language_ids = pc.index_in(
                batch["language"], pa.array(languages)
            ).to_numpy()
            return (
                np.repeat(language_ids.astype(np.intp) << _SLOT_BITS, np.diff(offsets))
                | slots
            )

        counts = count_slots(
            labelled, compute_language_slots, len(languages) << _SLOT_BITS
        )
        counts = counts.reshape(len(languages), -1)
        counts[:, 0] = 0
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        # Use the same smoothing floor for all languages so that an unseen script favours none.
        floor = _SMOOTHING * (frequencies.mean(axis=0) + 1 / counts.shape[1])
        return cls(languages, np.log(frequencies + floor).astype(np.float32))

    def evidence(self, text: ColumnOrName) -> Column:
        """Return the full text's log-likelihood for each language, minus the maximum.

        The result is null if the text has no letters. Trigrams overlap and words repeat, so the sum
        overstates the evidence and is divided by the square root of the trigram count.
        """
        return map_texts(text, self._evidence, "array<double>")

    def _evidence(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return pa.nulls(len(texts), pa.list_(pa.float64()))
        slots, is_letter, offsets = _hash_trigrams(texts)
        trigram_counts = np.add.reduceat(is_letter, offsets[:-1], dtype=np.int64)
        scores = np.column_stack(
            [
                np.add.reduceat(row[slots], offsets[:-1], dtype=np.float64)
                for row in self.log_chances
            ]
        )
        scaled = (scores - scores.max(axis=1, keepdims=True)) / np.sqrt(
            np.maximum(trigram_counts, 1)
        )[:, None]
        return pc.if_else(trigram_counts > 0, to_list_array(scaled), None)


def identify_languages(
    pages: DataFrame,
    model: LanguageModel,
    prior_strength: float = 4.0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``declared``, ``language`` and ``confidence`` for each row.

    ``text_language`` is the prediction from the text alone, or null if it has no letters; such a
    page is classified from the other signals and casts no vote in the prior. ``prior_strength`` is
    the pseudo-count of votes that each level inherits from its parent. Pages without a URL share
    the empty host, duplicate rows each vote, and ties go to the first language alphabetically. If
    the model has no languages, both predictions and the confidence are null.
    """
    num_languages = len(model.languages)
    languages = lit(model.languages).cast("array<string>")
    evidence = settle(_page_evidence(pages, model, id_col, url_col, html_col))
    features = _with_prior(evidence, _PRIOR_LEVELS, num_languages, prior_strength)
    features = lookup_join(
        features, _declaration_rates(evidence, model.languages), "claim"
    )
    suffix_map = create_map(
        *(lit(part) for item in SUFFIX_LANGUAGES.items() for part in item)
    )
    suffix_languages = split(coalesce(suffix_map[col("suffix")], lit("")), " ")

    def log_posterior(i: Column) -> Column:
        suffix_weight = when(
            array_contains(suffix_languages, languages[i]), _SUFFIX_ODDS
        ).otherwise(1.0)
        log_likelihood = coalesce(col("evidence")[i], lit(0.0))
        return log_likelihood + log(col("prior")[i] * col("rate")[i] * suffix_weight)

    scored = features.withColumn(
        "fused", evaluate_once(_build_language_array(num_languages, log_posterior))
    )
    with_max_score = scored.withColumn("best", evaluate_once(array_max("fused")))
    odds = transform("fused", lambda value: exp(value - col("best")))
    confidence = try_divide(lit(1), _array_sum(odds))
    return with_max_score.select(
        "page_id",
        "host",
        "declared",
        get(languages, array_argmax("evidence")).alias("text_language"),
        get(languages, array_argmax("fused")).alias("language"),
        confidence.alias("confidence"),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each byte's centred trigram slot (0 for non-letters), a letter mask and text offsets."""
    block = TextBlock.of(texts)
    letters = np.pad(_LETTER_LOOKUP.take(block.data), 1)
    is_letter = letters[1:-1] > 0
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * is_letter
    slots = trigrams * np.uint32(0x9E3779B1) >> 32 - _SLOT_BITS
    return slots.astype(np.intp), is_letter, block.offsets


def _page_evidence(
    pages: DataFrame, model: LanguageModel, id_col: str, url_col: str, html_col: str
) -> DataFrame:
    """Extract per-page language features. ``vote`` is the posterior given the text alone."""
    inputs = pages.select(pages[id_col], pages[url_col], sanitize_text(pages[html_col]))
    with_host = extract_host_and_path(
        inputs.toDF("page_id", "url", "html"), "url", "page_id", "html"
    )
    features = with_host.select(
        "page_id",
        regexp_replace("host", r"^.*@|\.?(:\d*)?$", "").alias("host"),
        extract_declared_language("html").alias("declared"),
        model.evidence(extract_visible_text("html")).alias("evidence"),
    )
    odds = transform("evidence", lambda value: exp(value))
    text_posterior = _build_language_array(
        len(model.languages),
        lambda i: coalesce(exp(col("evidence")[i]) / col("odds"), lit(0.0)),
    )
    is_known = col("declared").isin(model.languages)
    return features.withColumn("odds", evaluate_once(_array_sum(odds))).select(
        *features.columns,
        text_posterior.alias("vote"),
        when(is_known, col("declared")).otherwise("").alias("claim"),
        regexp_extract("host", _DOMAIN_PATTERN, 1).alias("domain"),
        substring_index("host", ".", -1).alias("suffix"),
        lit(True).alias("everything"),
    )


def _with_prior(
    members: DataFrame, levels: Sequence[str], num_languages: int, prior_strength: float
) -> DataFrame:
    """Add a leave-one-out ``prior``: the group's other votes, smoothed towards the group's prior.

    Each group casts one vote at the parent level regardless of its size, so a large host cannot
    dominate its domain. Excluding a member's own vote avoids double-counting its text.
    """
    if not levels:
        return members.withColumn(
            "prior", array_repeat(lit(1 / max(num_languages, 1)), num_languages)
        )
    vote_totals = members.groupBy(*levels).agg(
        _elementwise_sum("vote", num_languages).alias("votes")
    )
    groups = materialize(vote_totals.withColumn("voters", _array_sum(col("votes"))))
    vote = transform("votes", lambda votes: votes / greatest("voters", lit(1.0)))
    group_priors = _with_prior(
        groups.withColumn("vote", vote), levels[:-1], num_languages, prior_strength
    )
    group_stats = group_priors.select(
        *levels, struct("votes", "voters", "prior").alias("group")
    )
    other_voters = col("group.voters") - _array_sum(col("vote"))
    joined = lookup_join(members, group_stats, *levels).withColumn(
        "others", evaluate_once(other_voters)
    )

    def smooth_prior(i: Column) -> Column:
        other_votes = greatest(col("group.votes")[i] - col("vote")[i], lit(0.0))
        return (other_votes + prior_strength * col("group.prior")[i]) / (
            col("others") + prior_strength
        )

    return joined.select(
        *members.columns,
        _build_language_array(num_languages, smooth_prior).alias("prior"),
    )


def _declaration_rates(evidence: DataFrame, languages: list[str]) -> DataFrame:
    """Estimate ``rate``, the probability of each declared ``claim`` given each language.

    Only pages that declare a language count. Estimating the rates from the data down-weights a
    default tag left in place by page templates.
    """
    num_languages = len(languages)
    language_codes = lit(languages).cast("array<string>")
    declarations = materialize(
        evidence.groupBy("claim").agg(
            _elementwise_sum("vote", num_languages).alias("votes")
        )
    )
    declared_totals = declarations.filter("claim <> ''").agg(
        _elementwise_sum("votes", num_languages)
    )
    declarations = declarations.withColumn("all_votes", declared_totals.scalar())

    def estimate_rate(i: Column) -> Column:
        error_rate = (1 - _DECLARATION_PRIOR_ACCURACY) / max(num_languages, 1)
        prior_rate = when(
            language_codes[i] == col("claim"), _DECLARATION_PRIOR_ACCURACY
        ).otherwise(error_rate)
        smoothed_count = col("votes")[i] + _DECLARATION_PRIOR_STRENGTH * prior_rate
        smoothed_rate = smoothed_count / (
            col("all_votes")[i] + _DECLARATION_PRIOR_STRENGTH
        )
        return when(col("claim") == "", 1.0).otherwise(smoothed_rate)

    return declarations.select(
        "claim", _build_language_array(num_languages, estimate_rate).alias("rate")
    )


def _build_language_array(
    num_languages: int, element_fn: Callable[[Column], Column]
) -> Column:
    return transform(array_repeat(lit(0), num_languages), lambda _, i: element_fn(i))


def _elementwise_sum(vector_col: str, size: int) -> Column:
    return array(*(F.sum(col(vector_col)[i]) for i in range(size))).cast(
        "array<double>"
    )


def _array_sum(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda total, value: total + value)
