"""Detect licence text in documents, even if it was reflowed, commented out or lightly edited.

A single suffix automaton indexes the words of all templates. Each document is streamed through it
once, and its long matches against each template are chained in order into covered template spans.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from changeflow.llm.batches import apply_in_chunks
from changeflow.llm.corpus import with_struct_fields, text_or_empty
from changeflow.llm.license_templates import DEFAULT_TEMPLATES, Template
from changeflow.llm.suffix_automaton import SuffixAutomaton

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_SPAN_FIELDS = dict.fromkeys(
    ("start", "end", "template_start", "template_end"), pa.int64()
)
_FINDING_FIELDS = {
    "template": pa.string(),
    "label": pa.string(),
    **_SPAN_FIELDS,
    "coverage": pa.float64(),
}
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "findings": pa.list_(pa.struct(_FINDING_FIELDS))}
)


class _MatchChain(NamedTuple):
    """Aligned word ranges in a document and a template. `covered` counts the matched words."""

    start: int
    end: int
    template_start: int
    template_end: int
    covered: int


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _chain_matches(matches: list[_MatchChain], max_gap: int) -> list[_MatchChain]:
    """Chain matches that advance in both texts, and keep the best chain per start position."""
    active_chains, best_by_start = [], {}
    for match in sorted(matches):
        active_chains = [
            chain for chain in active_chains if match.start - chain.end <= max_gap
        ]
        best_chain = match
        for chain in active_chains:
            advance = min(
                match.end - chain.end, match.template_end - chain.template_end
            )
            covered = chain.covered + min(advance, match.covered)
            within_gap = match.template_start - chain.template_end <= max_gap
            if advance > 0 and within_gap and covered > best_chain.covered:
                best_chain = match._replace(
                    start=chain.start,
                    template_start=chain.template_start,
                    covered=covered,
                )
        active_chains.append(best_chain)
        if (
            best_chain.covered
            >= best_by_start.get(best_chain.start, best_chain).covered
        ):
            best_by_start[best_chain.start] = best_chain
    return list(best_by_start.values())


class _TemplateIndex:
    """A suffix automaton over the templates, with each state's end positions in each template."""

    def __init__(self, templates: Sequence[Template], min_match: int):
        template_words = [_words(template.text.encode()) for template in templates]
        self.sizes = [len(words) for words in template_words]
        self.min_matches = [
            size if template.verbatim else min(size, min_match)
            for template, size in zip(templates, self.sizes)
        ]
        self.automaton = automaton = SuffixAutomaton()
        for words in template_words:
            automaton.add(words)
        self.places = [[] for _ in automaton.link]
        for template_id, words in enumerate(template_words):
            for end, (state, _) in enumerate(automaton.matching_statistics(words), 1):
                while automaton.length[state] >= self.min_matches[template_id]:
                    self.places[state].append((template_id, end))
                    state = automaton.link[state]

    def long_matches(self, words: list[bytes]) -> dict[int, list[_MatchChain]]:
        """Return the maximal exact matches that meet the minimum length, by template index."""
        automaton = self.automaton
        min_length = min(self.min_matches)
        match_lengths = {}
        for end, (state, length) in enumerate(automaton.matching_statistics(words), 1):
            if length < min_length:
                continue
            longest_by_position = {}
            while length >= min_length:
                for position in self.places[state]:
                    longest_by_position.setdefault(position, length)
                state = automaton.link[state]
                length = automaton.length[state]
            for (template_id, template_end), size in longest_by_position.items():
                match_lengths[template_id, end - size, template_end - size] = size
        matches = defaultdict(list)
        for (template_id, start, offset), size in match_lengths.items():
            if size >= self.min_matches[template_id]:
                matches[template_id].append(
                    _MatchChain(start, start + size, offset, offset + size, size)
                )
        return matches


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_match: int = 4,
    max_gap: int = 16,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Add each document's `n_words`, its `findings`, their distinct sorted `labels`, and a `score`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Matches
    of at least `min_match` words are chained across gaps of up to `max_gap` words. A chain that
    covers at least `min_coverage` of its template is reported as a finding with the `template`,
    its `label`, the zero-based word ranges in both texts, and the `coverage`. `score` is the
    highest coverage, or 0 if there are no findings.

    Each row is scanned in full and independently, without a shuffle, so duplicate rows get the same
    result. Overlapping and tied findings are all returned, sorted by start and template. Null or
    empty text has no findings. Existing columns with the output names are overwritten, and empty
    input returns no rows.
    """
    if (
        min_match < 1
        or not templates
        or not all(_words(t.text.encode()) for t in templates)
    ):
        raise ValueError("templates and matches need at least one word")

    def make_scanner():
        index = _TemplateIndex(templates, min_match)

        def iter_findings(words: list[bytes]) -> Iterator[tuple]:
            for template_id, matches in index.long_matches(words).items():
                template = templates[template_id]
                for *span, covered in _chain_matches(matches, max_gap):
                    if (coverage := covered / index.sizes[template_id]) >= min_coverage:
                        yield template.name, template.label, *span, coverage

        def scan_text(text: bytes) -> tuple:
            words = _words(text)
            return len(words), sorted(
                iter_findings(words), key=lambda finding: (finding[2], finding)
            )

        return lambda texts: pa.array(
            [scan_text(text) for text in texts.to_pylist()], _SCAN_RESULT_TYPE
        )

    scan_result = apply_in_chunks(
        make_scanner, from_arrow_type(_SCAN_RESULT_TYPE), text_or_empty().cast("binary")
    )
    return with_struct_fields(docs, scan_result).withColumns(
        {
            "labels": F.sort_array(F.array_distinct("findings.label")),
            "score": F.coalesce(F.array_max("findings.coverage"), F.lit(0.0)),
        }
    )
