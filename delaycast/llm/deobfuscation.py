"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modelled as a noisy channel. Each ambiguous character can be kept, replaced with a
lookalike letter or deleted, each at a cost. The Viterbi algorithm finds the lowest-cost path
through these candidates under the channel model and a character language model of the corpus.
All costs are negative log probabilities (natural log).
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from delaycast.functions.columns import ColumnOrName
from delaycast.llm.blocks import count_slots, is_first, map_texts, concat_ranges, runs
from delaycast.llm.corpus import sanitize_text

# Maps leetspeak digits and symbols to the letters they can represent.
LOOKALIKE_CHARS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "!": "i",
    "|": "li",
    "+": "t",
}
_PUNCTUATION = "!|+"

_SUBSTITUTION_COST = 2.5
_SYMBOL_IN_WORD_COST = 3.0
_DOUBLING_COST = 8.0
_ELONGATION_COST = 0.5
_SPLIT_COST = 9.0
# Separators in a run of three or more single characters are more likely to be inside a spelled-out
# word than between words, especially if they are not spaces.
_SPELLING_OUT_COST = 0.0
_SPACE_IN_SPELLING_COST = 1.5
_PUNCTUATION_IN_SPELLING_COST = 5.0
_MAX_GAP = 3
# Longer ambiguous spans are decoded in chunks to bound the number of steps per block.
_MAX_LATTICE_STEPS = 96

# The model has 32 symbols: 0 for non-letters, a-z with accents stripped, and five buckets for all
# other letters.
_SYMBOL_BITS = 5
_NUM_SYMBOLS = 1 << _SYMBOL_BITS
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_NGRAM_ORDER - 1)
_MAX_CODE_POINT = 0xFFFF
_DROPPED_SENTINEL = np.uint32(0xFFFFFFFF)


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables from code point to lowercase form, model symbol and lookalike letters."""

    lower: np.ndarray
    symbols: np.ndarray
    lookalikes: np.ndarray

    @classmethod
    def build(cls) -> "Alphabet":
        """Build tables for the Basic Multilingual Plane. Other characters count as non-letters."""
        lower = np.arange(_MAX_CODE_POINT + 1, dtype=np.uint32)
        symbols = np.zeros(_MAX_CODE_POINT + 1, np.uint8)
        for char in filter(str.isalpha, map(chr, range(_MAX_CODE_POINT))):
            lower_char = char.lower()[0]
            letter_idx = ord(unicodedata.normalize("NFKD", lower_char)[0]) - ord("a")
            lower[ord(char)] = ord(lower_char)
            symbols[ord(char)] = 1 + (
                letter_idx if 0 <= letter_idx < 26 else 26 + letter_idx % 5
            )
        lookalikes = np.zeros((2, _MAX_CODE_POINT + 1), np.uint8)
        for leet_char, letters in LOOKALIKE_CHARS.items():
            lookalikes[: len(letters), ord(leet_char)] = list(letters.encode())
        return cls(lower, symbols, lookalikes)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts as lowercase, newline-padded code points, plus their end offsets."""
        strings = texts.to_pylist()
        joined = ("\n" * _NGRAM_ORDER).join(["", *strings, ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        lowered = np.where(
            codes > _MAX_CODE_POINT, codes, self.lower.take(codes, mode="clip")
        )
        return lowered, np.cumsum([_NGRAM_ORDER + len(text) for text in strings])

    def symbols_of(self, codes: np.ndarray) -> np.ndarray:
        """Map each code point to its model symbol."""
        return self.symbols.take(codes, mode="clip")


@dataclass(frozen=True)
class Restorer:
    """A character 4-gram model of words, storing each symbol's cost given the previous three."""

    alphabet: Alphabet
    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, text_col: str = "text") -> "Restorer":
        """Fit the model on the full text of every document."""
        alphabet = Alphabet.build()

        def get_ngrams(batch: pa.RecordBatch) -> np.ndarray:
            return encode_symbol_ngrams(
                alphabet.symbols_of(alphabet.read(batch["text"])[0])
            )

        texts = docs.select(sanitize_text(docs[text_col]).alias("text"))
        return cls.from_counts(
            alphabet, count_slots(texts, get_ngrams, _NUM_SYMBOLS**_NGRAM_ORDER)
        )

    @classmethod
    def from_counts(cls, alphabet: Alphabet, counts: np.ndarray) -> "Restorer":
        """Build the model from n-gram counts using Witten-Bell interpolation."""
        counts = counts.astype(np.float64)
        counts[0] = 0
        probs = np.full((1, _NUM_SYMBOLS), 1 / _NUM_SYMBOLS)
        for context_length in range(_NGRAM_ORDER):
            freqs = counts.reshape(
                -1, _NUM_SYMBOLS**context_length, _NUM_SYMBOLS
            ).sum(axis=0)
            num_types = np.maximum((freqs > 0).sum(axis=1, keepdims=True), 1)
            backoff = np.tile(probs, (len(freqs) // len(probs), 1))
            probs = (freqs + num_types * backoff) / (
                freqs.sum(axis=1, keepdims=True) + num_types
            )
        costs = -np.log(probs).ravel().astype(np.float32)
        # Repeated separators between words add no cost.
        costs[0] = 0
        return cls(alphabet, costs)

    def restored(self, text: ColumnOrName) -> Column:
        """Lowercase and deobfuscate the full text of a column. Nulls are treated as empty."""
        return map_texts(text, self.restore, "string")

    def restore(self, texts: pa.Array, letters_only: bool = False) -> pa.Array:
        """Deobfuscate texts, replacing non-letters with spaces if ``letters_only`` is set."""
        codes, ends = self.alphabet.read(texts)
        lattice = self.lattice(codes)
        codes[concat_ranges(lattice.starts, lattice.lengths)] = self.decode(lattice)
        dropped = np.flatnonzero(codes == _DROPPED_SENTINEL)
        codes = np.delete(codes, dropped)
        ends = ends - np.searchsorted(dropped, ends)
        if letters_only:
            codes = np.maximum(
                codes * (self.alphabet.symbols_of(codes) > 0), np.uint32(ord(" "))
            )
        joined = codes.tobytes().decode("utf-32-le")
        bounds = zip([0, *ends.tolist()], ends.tolist())
        return pa.array(
            [joined[start + _NGRAM_ORDER : end] for start, end in bounds], pa.string()
        )

    def lattice(self, codes: np.ndarray) -> "Lattice":
        """Build a lattice over the spans that have more than one candidate decoding."""
        symbols = self.alphabet.symbols_of(codes)
        is_leet = self.alphabet.lookalikes[0].take(codes, mode="clip") > 0
        in_word = (symbols > 0) | is_leet
        starts, ends = runs(in_word)
        gaps, widths = ends[:-1], starts[1:] - ends[:-1]
        same_line = codes[gaps] != ord("\n")
        repeats = np.flatnonzero((codes[1:] == codes[:-1]) & in_word[1:]) + 1
        drop_costs = np.full(len(codes), np.inf, np.float32)

        # Spaces and double letters are very common, so only add a deletion arc where dropping that
        # character alone improves the model score by more than the deletion cost.
        ngrams = encode_symbol_ngrams(symbols)
        spaces = gaps[same_line & (widths == 1)]
        for positions, cost in ((spaces, _SPLIT_COST), (repeats, _DOUBLING_COST)):
            drop_costs[positions[self._gain_of_dropping(ngrams, positions) > cost]] = (
                cost
            )
        elongated = (codes[repeats] == codes[repeats - 2]) | (
            codes[repeats] == codes[repeats + 1]
        )
        drop_costs[repeats[elongated]] = _ELONGATION_COST

        single_char = ends - starts == 1
        spaced = np.pad(
            single_char[:-1] & single_char[1:] & same_line & (widths <= _MAX_GAP), 1
        )
        spelled_out = np.flatnonzero(spaced[1:-1] & (spaced[:-2] | spaced[2:]))
        drop_costs[concat_ranges(gaps[spelled_out], widths[spelled_out])] = (
            _SPELLING_OUT_COST
        )

        droppable = drop_costs < np.inf
        starts, ends = runs(in_word | droppable)
        span_ids = np.searchsorted(
            ends, np.flatnonzero(is_leet | droppable), side="right"
        )
        span_ids = span_ids[is_first(span_ids)]
        starts, lengths = starts[span_ids], ends[span_ids] - starts[span_ids]
        cum_letters = np.cumsum(symbols[concat_ranges(starts, lengths)] > 0)[
            np.cumsum(lengths) - 1
        ]
        is_word = np.diff(cum_letters, prepend=0) > 0
        return Lattice(
            codes, drop_costs, *_chunk_spans(starts[is_word], lengths[is_word])
        )

    def readings(
        self, lattice: "Lattice", positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return four candidates per position and their channel costs.

        The candidates are the original character, two lookalike letters and deletion.
        """
        codes = lattice.codes[positions]
        letters = self.alphabet.lookalikes.take(codes, axis=1, mode="clip")
        symbol_in_word = (letters[0] > 0) & ~np.isin(
            codes, list(map(ord, _PUNCTUATION))
        )
        spelled_out = lattice.drop_costs[positions] == _SPELLING_OUT_COST
        gap_costs = np.where(
            codes == ord(" "), _SPACE_IN_SPELLING_COST, _PUNCTUATION_IN_SPELLING_COST
        )
        costs = [
            symbol_in_word * _SYMBOL_IN_WORD_COST + spelled_out * gap_costs,
            *np.where(letters > 0, _SUBSTITUTION_COST, np.inf),
            lattice.drop_costs[positions],
        ]
        candidates = [codes, *letters, np.full(len(codes), _DROPPED_SENTINEL)]
        return np.column_stack(candidates), np.column_stack(costs)

    def decode(self, lattice: "Lattice") -> np.ndarray:
        """Run Viterbi decoding on all spans at once and return the best candidate per character."""
        offsets = np.cumsum(lattice.lengths) - lattice.lengths
        candidates, channel_costs = self.readings(
            lattice, concat_ranges(lattice.starts, lattice.lengths)
        )
        symbols = self.alphabet.symbols_of(candidates)
        span = np.arange(len(offsets))
        context = np.zeros_like(span)
        cost = np.zeros(len(span))
        active = span
        backpointers = []
        while len(span):
            pos = offsets[span] + len(backpointers)
            parent, arc = np.nonzero(channel_costs[pos] < np.inf)
            span = span[parent]
            pos = pos[parent]
            context = context[parent]
            candidate = candidates[pos, arc]
            ngram = context << _SYMBOL_BITS | symbols[pos, arc]
            is_emitted = candidate != _DROPPED_SENTINEL
            cost = (
                cost[parent] + channel_costs[pos, arc] + self.costs[ngram] * is_emitted
            )
            context = np.where(is_emitted, _next_context(ngram), context)
            # At the end of a span, add the end-of-word cost and collapse to a single final state.
            is_final = lattice.lengths[span] == len(backpointers) + 1
            cost += self.costs[context << _SYMBOL_BITS] * is_final
            state = span * _NUM_CONTEXTS + context * ~is_final
            best = np.lexsort((cost, state))
            best = best[is_first(state[best])]
            backpointers.append(
                (active[parent[best]], pos[best], candidate[best], is_final[best])
            )
            active = np.flatnonzero(~is_final[best])
            span = span[best[active]]
            context = context[best[active]]
            cost = cost[best[active]]

        decoded = np.empty(len(candidates), np.uint32)
        paths = np.zeros(0, np.intp)
        for parents, positions, chosen, is_final in reversed(backpointers):
            paths = np.append(paths, np.flatnonzero(is_final))
            decoded[positions[paths]] = chosen[paths]
            paths = parents[paths]
        return decoded

    def _gain_of_dropping(
        self, ngrams: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        gain = self.costs.take(ngrams[positions])
        edited = ngrams[positions - 1]
        for offset in range(1, _NGRAM_ORDER):
            original = ngrams[positions + offset]
            edited = _next_context(edited) << _SYMBOL_BITS | original & (
                _NUM_SYMBOLS - 1
            )
            gain += self.costs.take(original) - self.costs.take(edited)
        return gain


@dataclass(frozen=True)
class Lattice:
    """Code points, their deletion costs and the ambiguous spans to decode."""

    codes: np.ndarray
    drop_costs: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def encode_symbol_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Pack each symbol and up to three preceding symbols of the same word into one integer."""
    ngrams = symbols.astype(np.int32)
    previous = symbols
    for distance in range(1, _NGRAM_ORDER):
        previous = previous[:-1] * (symbols[distance - 1 : -1] > 0)
        ngrams[distance:] |= previous.astype(np.int32) << _SYMBOL_BITS * distance
    return ngrams


def _next_context(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams & (_NUM_CONTEXTS - 1)) * (ngrams & (_NUM_SYMBOLS - 1) > 0)


def _chunk_spans(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = -(-lengths // _MAX_LATTICE_STEPS)
    offsets = _MAX_LATTICE_STEPS * concat_ranges(np.zeros_like(counts), counts)
    remaining = np.repeat(lengths, counts) - offsets
    return np.repeat(starts, counts) + offsets, np.minimum(
        remaining, _MAX_LATTICE_STEPS
    )
