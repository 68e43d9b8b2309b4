"""URL filtering with allow and block glob rules, matched in one pass by a Shift-And automaton.

Each character of each rule is one state, and the states are packed into a bit vector of 64-bit
words (Baeza-Yates and Gonnet, 1992). Each URL byte costs one shift and two masks on that vector,
regardless of the wildcards in the rules, so no URL can trigger backtracking.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, regexp_extract, when

from delaycast.llm.blocks import TextBlock, map_texts
from delaycast.llm.corpus import lower_ascii, sanitize_text

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_STATE_WORDS = 1 << 18
_BYTES = np.arange(256)
_IS_UTF8_CONTINUATION = _BYTES >> 6 == 2
_EMPTY_BYTE_MASK = np.zeros(256, bool)


@dataclass(frozen=True)
class Rule:
    """An ``allow`` or ``block`` rule for a host, including its subdomains, and a path prefix.

    Within the host or the path, ``*`` matches any characters and ``?`` matches exactly one. A
    backslash escapes the next character. Host matching is ASCII case-insensitive.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")
        if not self.host or "/" in self.host or self.path[:1] not in ("", "/"):
            raise ValueError(
                f"{self} needs a host without a slash and a path that starts with one"
            )

    def __str__(self) -> str:
        return self.host + self.path

    @classmethod
    def parse(cls, line: str) -> "Rule":
        """Parse a rule such as ``block ads*.example.com/track/``."""
        verdict, pattern = line.split()
        host, slash, path = pattern.partition("/")
        return cls(verdict, host, slash + path)

    def globs(self) -> list[bytes]:
        """Expand the rule into globs that fully match every ``host + path`` it applies to."""
        host = self.host.encode().lower()
        paths = [self.path.encode() + b"*"] if self.path else [b"", b"/*"]
        return [prefix + host + path for prefix in (b"", b"*.") for path in paths]


class WildcardAutomaton:
    """Globs compiled to Shift-And bit masks, using 64 bytes of memory per glob byte."""

    def __init__(self, globs: Sequence[bytes]):
        num_words = sum(len(glob) + 1 for glob in globs) // 64 + 1
        self._enters = np.zeros((256, num_words), np.uint64)
        self._stays = np.zeros((256, num_words), np.uint64)
        self._initial = np.zeros(num_words, np.uint64)
        self._final = np.zeros(num_words, np.uint64)
        self._glob_ending_at = np.full(64 * num_words + 1, -1, np.int32)
        state = -1
        for glob_index, glob in enumerate(globs):
            for step, (entry_mask, loop_mask) in enumerate(
                _iter_state_transitions(glob)
            ):
                state += 1
                word = state // 64
                bit = np.uint64(1 << state % 64)
                self._enters[entry_mask, word] |= bit
                self._stays[loop_mask, word] |= bit
                if step == 0:
                    self._initial[word] |= bit
            self._final[word] |= bit
            self._glob_ending_at[state] = glob_index

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or -1 if none does."""
        block = TextBlock.of(texts)
        lengths = np.diff(block.offsets) - 1
        longest_first = np.argsort(-lengths, kind="stable")
        matches = np.empty(len(block), np.int32)
        batch_size = max(1, _STATE_WORDS // len(self._initial))
        for batch_start in range(0, len(block), batch_size):
            rows = longest_first[batch_start : batch_start + batch_size]
            accepted = (
                self._run(block.data, block.offsets[rows], lengths[rows]) & self._final
            )
            word = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(rows)), word]
            lowest_set_bit = 64 * word + np.bitwise_count(~bits & (bits - np.uint64(1)))
            matches[rows] = np.where(
                bits != 0, self._glob_ending_at[lowest_set_bit], -1
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        states = np.tile(self._initial, (len(starts), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for position, count in enumerate(active_counts):
            active = states[:count]
            byte = data[starts[:count] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            states[:count] = shifted & self._enters[byte] | active & self._stays[byte]
        return states


def _iter_state_transitions(glob: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each state's entry and self-loop byte masks. No byte enters the initial state."""
    wildcard_mask, escaped = _BYTES != ord("/"), False
    entry_mask = loop_mask = _EMPTY_BYTE_MASK
    for byte in glob:
        unescaped_char = None if escaped else chr(byte)
        escaped = False
        if unescaped_char == "\\":
            escaped = True
        elif unescaped_char == "*":
            loop_mask = wildcard_mask
        else:
            yield entry_mask, loop_mask
            if unescaped_char == "?":
                entry_mask = wildcard_mask & ~_IS_UTF8_CONTINUATION
                loop_mask = _IS_UTF8_CONTINUATION
            else:
                entry_mask = _BYTES == byte
                loop_mask = _EMPTY_BYTE_MASK
                wildcard_mask = wildcard_mask | entry_mask
    yield entry_mask, loop_mask


def extract_host_and_path(
    pages: DataFrame, url_col: str, *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols`` and the canonical URL as a lowercase ``host`` and a ``path``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, and the path from there to ``?``
    or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(sanitize_text(pages[url_col]), _URL_PATTERN, group)
        for group in (1, 2)
    )
    return pages.select(
        *passthrough_cols, lower_ascii(host).alias("host"), path.alias("path")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule`` and ``verdict``.

    The longest matching rule takes precedence. Ties are broken by block before allow, then
    alphabetically. If no rule matches, as for a URL that is null or has no host, the rule is null
    and the verdict is ``default``. URLs are never truncated, duplicate rows get the same verdict,
    and no shuffle is needed.
    """
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule))
    )
    rule_per_glob = [rule for rule in ranked_rules for _ in rule.globs()]
    automaton = WildcardAutomaton(
        [glob for rule in ranked_rules for glob in rule.globs()]
    )
    outcomes = pa.array(
        [(None, default), *((str(rule), rule.verdict) for rule in rule_per_glob)],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )
    urls_df = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url"))
    outcome = map_texts(
        when(col("host") != "", concat("host", "path")),
        lambda texts: outcomes.take(_first_matching_rules(automaton, texts) + 1),
        "rule string, verdict string",
    )
    classified_df = extract_host_and_path(urls_df, "url", "page_id").withColumn(
        "outcome", outcome
    )
    return classified_df.select("page_id", "host", "path", "outcome.*")


def _first_matching_rules(automaton: WildcardAutomaton, urls: pa.Array) -> np.ndarray:
    has_host = pc.binary_length(urls).to_numpy() > 0
    return np.where(has_host, automaton.first_matches(urls), -1)
