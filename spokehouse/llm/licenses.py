"""Detect licence names and notices in documents, including edited or truncated notices.

A single suffix automaton indexes the words of all templates. Streaming a text through it gives the longest template
match ending at each word. Long matches are chained into spans in template order, and a span is reported if it covers
enough of its template. The automaton is broadcast, so documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.llm.batches import lookup_indices, slice_batches
from spokehouse.llm.corpus import select_texts
from spokehouse.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from spokehouse.llm.shipping import broadcast
from spokehouse.llm.suffix_automaton import SuffixAutomaton
from spokehouse.llm.words import ALPHANUMERIC, Words, ngram_hashes

# A match is long if it has at least this many words or covers an entire template.
LONG_MATCH_WORDS = 4

# Maximum gap between two chained matches, in both the text and the template.
MAX_GAP_WORDS = 12

# A span is reported if it covers at least this fraction of its template, or at least this many of its words.
MIN_COVERAGE = 0.85
SUFFICIENT_MATCH_WORDS = 16

# Caps the broadcast size. This is well above the combined word count of all widely used licences.
MAX_TEMPLATE_WORDS = 500_000

SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, mentions array<struct<start: bigint, label: string>>, "
    "notices array<struct<start: bigint, end: bigint, label: string, words: bigint, coverage: double>>"
)


class NoticeMatch(NamedTuple):
    """A text span, in word offsets, where ``words`` is the number of template words matched in order."""

    start: int
    end: int
    label: str
    words: int
    coverage: float


class _MatchChain(NamedTuple):
    """Chained matches covering ``words`` words, ending at ``end`` in the text and ``template_end`` in the template."""

    words: int
    start: int
    end: int
    template_end: int


class LicenseIndex:
    """A suffix automaton over ``(label, text)`` templates. Names must match in full; notices may match partially."""

    def __init__(
        self,
        names: Sequence[tuple[str, str]] = LICENSE_NAMES,
        notices: Sequence[tuple[str, str]] = LICENSE_NOTICES,
    ):
        self.labels, texts = zip(*names, *notices)
        self.name_count = len(names)
        words = _words(pa.array(texts))
        self.sizes = words.counts().tolist()
        if min(self.sizes) < 2 or sum(self.sizes) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"a template needs two words, and all together may have {MAX_TEMPLATE_WORDS}"
            )
        templates = np.split(words.hashes(), words.bounds[1:-1])
        self.automaton = SuffixAutomaton(template.tolist() for template in templates)
        self.word_pairs = np.unique(
            np.concatenate([ngram_hashes(template, 2) for template in templates])
        )

    def scan(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, list[list[tuple[int, str]]], list[list[NoticeMatch]]]:
        """Return each text's word count, licence name mentions as ``(start, label)``, and notice matches."""
        words = _words(texts)
        hashes = words.hashes()
        mentions = [[] for _ in range(len(texts))]
        notices = [[] for _ in range(len(texts))]
        for row, candidate_spans in groupby(
            self._stretches(words, hashes), lambda span: span[0]
        ):
            row_offset, matches = int(words.bounds[row]), defaultdict(list)
            for _, start, end in candidate_spans:
                for template_id, match in self._long_runs(
                    hashes[start:end].tolist(), start - row_offset
                ):
                    if template_id < self.name_count:
                        mentions[row].append((match.start, self.labels[template_id]))
                    else:
                        matches[template_id].append(match)
            mentions[row].sort()
            notices[row] = _drop_overlapping_notices(
                [
                    notice
                    for template_id in matches
                    for notice in self._notices(template_id, matches[template_id])
                ]
            )
        return words.counts(), mentions, notices

    def _stretches(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(row, start, end)`` for candidate spans, in which every word bigram occurs in some template."""
        is_known_bigram = np.zeros(len(hashes) + 1, bool)
        is_known_bigram[1:-1] = (
            lookup_indices(ngram_hashes(hashes, 2), self.word_pairs) >= 0
        )
        is_known_bigram[words.bounds] = False
        bounds = np.flatnonzero(np.diff(is_known_bigram))
        return zip(
            words.owners(bounds[::2]).tolist(),
            bounds[::2].tolist(),
            (bounds[1::2] + 1).tolist(),
        )

    def _long_runs(
        self, tokens: list[int], offset: int
    ) -> Iterator[tuple[int, _MatchChain]]:
        """Yield each maximal long match between a candidate span and a template, as a single-match chain."""
        by_start = {}
        for end, (match_length, state) in enumerate(
            self.automaton.matching_statistics(tokens), offset + 1
        ):
            for template_id, template_end, length in self.automaton.occurrences(
                state, match_length, 2
            ):
                if length == self.sizes[template_id] or (
                    length >= LONG_MATCH_WORDS and template_id >= self.name_count
                ):
                    match = _MatchChain(length, end - length, end, template_end)
                    by_start[template_id, match.start, template_end - length] = match
        return ((template_id, match) for (template_id, _, _), match in by_start.items())

    def _notices(
        self, template_id: int, matches: list[_MatchChain]
    ) -> Iterator[NoticeMatch]:
        """Extend the best compatible chain with each match, and yield the chains with sufficient coverage."""
        active_chains: list[_MatchChain] = []
        for match in sorted(matches, key=lambda match: match.start):
            active_chains = [
                chain
                for chain in active_chains
                if match.start - chain.end <= MAX_GAP_WORDS
            ]
            best = match
            for chain in active_chains:
                template_advance = match.template_end - chain.template_end
                added_words = min(match.words, match.end - chain.end, template_advance)
                if added_words > 0 and template_advance - match.words <= MAX_GAP_WORDS:
                    best = max(
                        best,
                        match._replace(
                            words=chain.words + added_words, start=chain.start
                        ),
                    )
            active_chains.append(best)
            coverage = best.words / self.sizes[template_id]
            if coverage >= MIN_COVERAGE or best.words >= SUFFICIENT_MATCH_WORDS:
                yield NoticeMatch(
                    best.start, best.end, self.labels[template_id], best.words, coverage
                )


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Return ``(doc_id, n_words, mentions, notices)`` for each row, with positions as zero-based word offsets.

    Only ASCII letters are lower-cased; a word is a sequence of digits, a-z and non-ASCII characters. ``mentions``
    lists every occurrence of a licence name. When notices overlap, only the one with the most matched words is kept.
    Null or empty texts get a word count of 0 and empty lists. Duplicate rows are scanned independently.
    """
    broadcast_index = broadcast(docs.sparkSession, index or LicenseIndex())
    schema = to_arrow_schema(StructType.fromDDL(SCAN_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], *broadcast_index.value.scan(batch["text"])], schema
            )

    return select_texts(docs).mapInArrow(scan_batches, SCAN_SCHEMA)


def _words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), ALPHANUMERIC)


def _drop_overlapping_notices(notices: list[NoticeMatch]) -> list[NoticeMatch]:
    """Greedily select non-overlapping notices in descending order of matched word count."""
    covered_positions, selected = set(), []
    for notice in sorted(
        notices, key=lambda notice: (-notice.words, -notice.coverage, notice)
    ):
        if covered_positions.isdisjoint(range(notice.start, notice.end)):
            covered_positions.update(range(notice.start, notice.end))
            selected.append(notice)
    return sorted(selected)
