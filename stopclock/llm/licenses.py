"""Detect license texts and notices in documents.

Templates are fingerprinted by winnowing, and an inverted index maps each fingerprint to its template and position.
Every word trigram of a document is looked up in the index. Hits for the same template on nearby diagonals form a
candidate, and a banded local alignment around those diagonals gives the template coverage and the match location.
See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (2003).

The index size depends on the templates rather than the corpus, so it is broadcast and the scan needs no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from types import SimpleNamespace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.llm.license_templates import Template, standard_templates
from stopclock.llm.tasks import ngram_hashes, arrow_row_udf, word_hashes
from stopclock.llm.texts import sanitize_text

# Any GRAM + WINDOW - 1 consecutive words of a template contain at least one of its fingerprints.
GRAM, WINDOW = 3, 4
# An index of this many words (more than all SPDX licenses combined) uses about 200 MB per task.
MAX_TEMPLATE_WORDS = 1_000_000

# Words are lowercased runs of ASCII letters and digits, so punctuation and comment markers are ignored.
_WORD = re.compile("[A-Za-z0-9]+")
_NORMALIZE_TABLE = bytes(
    byte if bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()
_FILTER_SLOTS = np.uint64(1 << 22)
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
)


def _tokenize(text: str) -> list[bytes]:
    return (
        text.encode().translate(_NORMALIZE_TABLE).replace(b"licenc", b"licens").split()
    )


def winnow(hashes: np.ndarray, window_size: int = WINDOW) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def build_index(templates: Sequence[Template]) -> SimpleNamespace:
    index = SimpleNamespace(
        templates=[], postings=defaultdict(list), maybe=np.zeros(_FILTER_SLOTS, bool)
    )
    for template_id, template in enumerate(templates):
        hashes = word_hashes(_tokenize(template.text))
        if len(hashes) < GRAM:
            raise ValueError(
                f"A template of {template.license} has fewer than {GRAM} words"
            )
        ngrams = ngram_hashes(hashes, GRAM)
        for template_pos in winnow(ngrams).tolist():
            index.postings[int(ngrams[template_pos])].append(
                (template_id, template_pos)
            )
            index.maybe[ngrams[template_pos] % _FILTER_SLOTS] = True
        phrases = (
            [template.required, template.title]
            if template.title
            else [template.required]
        )
        index.templates.append(
            (
                template.license,
                hashes,
                [b" ".join([b"", *_tokenize(text), b""]) for text in phrases],
            )
        )
    if sum(len(words) for _, words, _ in index.templates) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_WORDS} words; scan for them in several runs"
        )
    return index


def align(
    template: Sequence, document: Sequence, low: int, high: int
) -> tuple[int, int, int, int]:
    """Find the best local alignment on diagonals ``low`` to ``high`` (document position minus template position).

    Returns the score, the number of matching words, and the start and end positions in the document.
    """
    best = empty_cell = (0, 0, 0, 0)
    prev_row: dict[int, tuple] = {}
    for template_pos, word in enumerate(template):
        current_row = {}
        for doc_pos in range(
            max(0, template_pos + low), min(len(document), template_pos + high + 1)
        ):
            score, num_matches, start, _ = prev_row.get(
                doc_pos - 1, (0, 0, doc_pos, doc_pos)
            )
            is_match = document[doc_pos] == word
            gap_cell = max(
                prev_row.get(doc_pos, empty_cell),
                current_row.get(doc_pos - 1, empty_cell),
            )
            diagonal_cell = (
                score + (_MATCH if is_match else _MISMATCH),
                num_matches + is_match,
                start,
                doc_pos + 1,
            )
            if (cell := max(diagonal_cell, (gap_cell[0] + _GAP, *gap_cell[1:])))[0] > 0:
                current_row[doc_pos] = cell
                best = max(best, cell)
        prev_row = current_row
    return best


def _find_diagonal_bands(
    hits: list[tuple[int, int]], slack: int
) -> set[tuple[int, int]]:
    """Chain one template's (document position, template position) hits and return a diagonal band per occurrence.

    Long texts repeat phrases, so spurious hits are mixed in with those of a real occurrence. Each hit therefore
    extends the longest chain on a nearby diagonal, and the longest chain from each starting hit defines a band.
    """
    chain_ends, longest_chains = {}, {}
    for hit_idx, (doc_pos, template_pos) in enumerate(hits):
        diagonal = doc_pos - template_pos
        nearby_diagonals = chain_ends.keys() & range(
            diagonal - 4 * slack, diagonal + 4 * slack + 1
        )
        predecessors = (
            chain
            for prev_doc_pos, prev_template_pos, chain in map(
                chain_ends.get, nearby_diagonals
            )
            if prev_doc_pos < doc_pos and prev_template_pos < template_pos
        )
        length, first_hit, low, high = max(
            predecessors, default=(0, hit_idx, diagonal, diagonal)
        )
        chain = (length + 1, first_hit, min(low, diagonal), max(high, diagonal))
        chain_ends[diagonal] = (doc_pos, template_pos, chain)
        longest_chains[first_hit] = max(chain, longest_chains.get(first_hit, chain))
    return {(low - slack, high + slack) for _, _, low, high in longest_chains.values()}


def _count_matches_in_band(
    template: np.ndarray, document: np.ndarray, low: int, high: int
) -> int:
    """Count template words that match on any diagonal in the band, an upper bound for any alignment within it."""
    is_matched = np.zeros(len(template), bool)
    for diagonal in range(max(low, 1 - len(template)), min(high + 1, len(document))):
        start = max(0, -diagonal)
        end = min(len(template), len(document) - diagonal)
        is_matched[start:end] |= (
            template[start:end] == document[start + diagonal : end + diagonal]
        )
    return np.count_nonzero(is_matched)


def _find_matches(
    index: SimpleNamespace, min_coverage: float, slack: int, text: str
) -> list[tuple]:
    words = _tokenize(text)
    hashes = word_hashes(words)
    ngrams = ngram_hashes(hashes, GRAM)
    hits_by_template = defaultdict(list)
    for doc_pos in np.flatnonzero(index.maybe[ngrams % _FILTER_SLOTS]).tolist():
        for template_id, template_pos in index.postings.get(int(ngrams[doc_pos]), ()):
            hits_by_template[template_id].append((doc_pos, template_pos))
    if not hits_by_template:
        return []

    document, candidates = hashes.tolist(), []
    for template_id, hits in hits_by_template.items():
        license_id, template, phrases = index.templates[template_id]
        if len(document) / len(template) < min_coverage:
            continue
        for low, high in _find_diagonal_bands(hits, min(slack, len(template) // 3)):
            # Many templates share a fingerprint, but most match too few words to be worth aligning.
            if (
                _count_matches_in_band(template, hashes, low, high) / len(template)
                < min_coverage
            ):
                continue
            score, num_matches, start, end = align(
                template.tolist(), document, low, high
            )
            aligned_text = b" ".join([b"", *words[start:end], b""])
            if num_matches / len(template) >= min_coverage and any(
                phrase in aligned_text for phrase in phrases
            ):
                candidates.append(
                    (score, num_matches / len(template), license_id, start, end)
                )
    if not candidates:
        return []

    spans = [word.span() for word in _WORD.finditer(text)]
    is_covered = np.zeros(len(words), bool)
    matches = []
    for _, coverage, license_id, start, end in sorted(candidates, reverse=True):
        if not is_covered[start:end].any():
            is_covered[start:end] = True
            matches.append((license_id, coverage, spans[start][0], spans[end - 1][1]))
    return sorted(matches, key=lambda match: match[2])


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.7,
    slack: int = 12,
) -> DataFrame:
    """Return each row's ``doc_id``, distinct ``licenses`` sorted by name, and ``matches`` sorted by position.

    Each match has a ``license``, a ``coverage`` (the fraction of template words found in order), and ``start`` and
    ``end`` offsets in code points. When matches overlap, the highest-scoring alignment is kept. ``slack`` is the
    number of words an alignment may drift from its fingerprints' diagonals. Notices and opening paragraphs are
    separate standard templates, so a coverage of 1 does not imply that the full license text is present.

    Null or empty texts have no matches, and long texts are not truncated. Rows are scanned independently,
    regardless of their ID and without deduplication. Other columns are ignored.
    """
    sc = documents.sparkSession.sparkContext
    index = sc.broadcast(
        build_index(standard_templates() if templates is None else templates)
    )
    matches_col = arrow_row_udf(
        lambda: partial(_find_matches, index.value, min_coverage, slack),
        _MATCHES_SCHEMA,
        sanitize_text(),
    )
    matches_df = documents.select("doc_id", matches_col.alias("matches"))
    return matches_df.select(
        "doc_id",
        F.array_sort(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )
