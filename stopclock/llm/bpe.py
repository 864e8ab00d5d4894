"""Byte-level BPE encoding by backtracking, and decoding with an offset table.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: encoding the
pair's bytes in isolation yields the same two tokens. The encoder therefore never applies merges. It picks the longest
token at the current position that is compatible with the previous one, and backtracks to shorter tokens at a dead
end. Each prefix has a unique encoding, so dead ends are never revisited and the run time is linear in the text length.
See Berglund and van der Merwe, "Formalizing BPE tokenization" (2023).

Encoding and decoding each take one pass with no shuffle. Only the vocabulary tables, a few megabytes, are broadcast.
"""

import json
import math
import re
from array import array
from collections.abc import Callable
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import ahocorasick
import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.llm.tasks import arrow_row_udf
from stopclock.llm.texts import sanitize_text

# The standard byte-level pre-tokenization regex. Tokens never cross the boundaries of the resulting pieces.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16. The tokenizers library does not classify them as letters or digits.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
# Bytes that map to their own code point in a vocabulary file. The rest map to consecutive code points from 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_NO_TOKEN = -1
# Per-task cache limits for pair compatibility and short-piece encodings. Together at most about 100 MB.
_PAIR_CACHE_SIZE = 1 << 17
_PIECE_CACHE_SIZE = 1 << 19
_MAX_CACHED_PIECE_LENGTH = 32
_SEEN_FILTER_SIZE = 8 * _PIECE_CACHE_SIZE


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )


def _compatible(tables: SimpleNamespace, left: int, right: int) -> bool:
    """Undo two adjacent tokens' merges, latest first, to check that no cross-boundary merge takes priority."""
    left_rank_limit = right_rank_limit = math.inf
    while True:
        boundary_rank = tables.merge_rank.get((left, right))
        # When the same merge applies at two positions, the leftmost is applied first.
        if (
            boundary_rank is not None
            and boundary_rank < left_rank_limit
            and boundary_rank <= right_rank_limit
        ):
            return False
        if tables.rank[left] > tables.rank[right]:
            left_rank_limit = tables.rank[left]
            left = tables.halves[left][1]
        elif right in tables.halves:
            right_rank_limit = tables.rank[right]
            right = tables.halves[right][0]
        else:
            return True


def _build_encoding_tables(
    spec: dict, token_bytes: dict[int, bytes]
) -> SimpleNamespace:
    vocabulary = spec["model"]["vocab"]
    vocab_size = max(token_bytes) + 1
    tables = SimpleNamespace(
        merge_rank={},
        halves={},
        rank=[-1] * vocab_size,
        length=[len(token_bytes.get(token, b"")) for token in range(vocab_size)],
        shorter=[_NO_TOKEN] * vocab_size,
        automaton=ahocorasick.Automaton(ahocorasick.STORE_INTS),
        special={token["content"]: token["id"] for token in spec["added_tokens"]},
    )
    reachable = {
        token for token_str, token in vocabulary.items() if len(token_str) == 1
    }
    if len(reachable) < 256:
        raise ValueError("The vocabulary lacks a token for some bytes")
    for rank, merge in enumerate(spec["model"]["merges"]):
        first, second = merge.split(" ") if isinstance(merge, str) else merge
        pair, token = (vocabulary[first], vocabulary[second]), vocabulary[
            first + second
        ]
        # Skip unreachable merges, whose two tokens are never adjacent after the earlier merges are applied.
        if reachable.issuperset(pair) and _compatible(tables, *pair):
            tables.merge_rank[pair], tables.halves[token], tables.rank[token] = (
                rank,
                pair,
                rank,
            )
            reachable.add(token)

    token_by_key = {token_bytes[token].decode("latin-1"): token for token in reachable}
    for key, token in token_by_key.items():
        tables.automaton.add_word(key, token)
        prefixes = (key[:end] for end in range(len(key) - 1, 0, -1))
        tables.shorter[token] = next(
            (token_by_key[prefix] for prefix in prefixes if prefix in token_by_key),
            _NO_TOKEN,
        )
    tables.automaton.make_automaton()
    return tables


def _get_token_bytes(spec: dict) -> dict[int, bytes]:
    """Return a mapping from token id to the token's bytes."""
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    to_latin = {256 + index: byte for index, byte in enumerate(non_printable)}
    special = {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    regular = (
        (token_str, token)
        for token_str, token in spec["model"]["vocab"].items()
        if token not in special
    )
    return {
        token: token_str.translate(to_latin).encode("latin-1")
        for token_str, token in regular
    } | special


class _PairCompatibilityCache(dict):
    """Cache of whether two adjacent tokens are compatible, keyed by ``left * len(tables.rank) + right``."""

    def __init__(self, tables: SimpleNamespace):
        super().__init__()
        self._tables = tables

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        self[pair_key] = is_compatible = _compatible(
            self._tables, *divmod(pair_key, len(self._tables.rank))
        )
        return is_compatible


class _PieceEncodingCache(dict):
    """Cache mapping a piece to its token ids as packed 32-bit integers. Encodes the piece on a cache miss.

    Most distinct pieces occur only once, so a new piece only records a fingerprint and is cached when seen again.
    """

    def __init__(self, tables: SimpleNamespace):
        super().__init__()
        self._tables = tables
        self._compatible = _PairCompatibilityCache(tables)
        self._marks = bytearray(_SEEN_FILTER_SIZE)

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self._backtrack(piece.encode().decode("latin-1"))).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH and self._came_before(piece):
            if len(self) >= _PIECE_CACHE_SIZE:
                self.clear()
            self[piece] = packed
        return packed

    def _came_before(self, piece: str) -> bool:
        high_bits, slot = divmod(hash(piece), _SEEN_FILTER_SIZE)
        previous_fingerprint, self._marks[slot] = self._marks[slot], high_bits % 255 + 1
        return previous_fingerprint == self._marks[slot]

    def _backtrack(self, key: str) -> list[int]:
        token_length = self._tables.length
        longest_prefix = self._tables.shorter
        compatible = self._compatible
        # Matches are ordered by end position, so the last match for each start position is the longest.
        longest_match = {
            last + 1 - token_length[token]: token
            for last, token in self._tables.automaton.iter(key)
        }
        ids, dead_ends, position, token, vocab_size = (
            [],
            set(),
            0,
            longest_match[0],
            len(self._tables.rank),
        )
        while True:
            end = position + token_length[token]
            if end not in dead_ends and (
                not ids or compatible[ids[-1] * vocab_size + token]
            ):
                ids.append(token)
                if end == len(key):
                    return ids
                position, token = end, longest_match[end]
                continue
            while (token := longest_prefix[token]) == _NO_TOKEN:
                dead_ends.add(position)
                token = ids.pop()
                position -= token_length[token]


def _make_pretokenizer() -> Callable[[str], list[str]]:
    piece_pattern = regex.compile(PRETOKENIZE_PATTERN)
    ranges = re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
    )
    # The first character class rejects most characters with a single range check.
    newer_char_pattern = re.compile(f"[{ranges[0]}-{ranges[-1]}](?<=[{ranges}])")

    def pretokenize(text: str) -> list[str]:
        if text.isascii() or not newer_char_pattern.search(text):
            return piece_pattern.findall(text, concurrent=False)
        return [
            text[slice(*match.span())]
            for match in piece_pattern.finditer(newer_char_pattern.sub("\ufffd", text))
        ]

    return pretokenize


def _make_encoder(tables: SimpleNamespace) -> Callable[[str], np.ndarray]:
    piece_cache = _PieceEncodingCache(tables)
    pretokenize = _make_pretokenizer()
    special_tokens = sorted(tables.special, key=len, reverse=True)
    special_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
    )

    def encode(text: str) -> np.ndarray:
        packed = []
        for index, part in enumerate(special_pattern.split(text)):
            if index % 2:
                packed.append(array("i", [tables.special[part]]))
            else:
                packed.extend(map(piece_cache.__getitem__, pretokenize(part)))
        return np.frombuffer(b"".join(packed), np.int32)

    return encode


def _decode(spelled: np.ndarray, offsets: np.ndarray, ids: np.ndarray | None) -> str:
    if ids is None:
        return ""
    ids = ids[(ids >= 0) & (ids < len(offsets) - 1)].astype(np.intp)
    ends = offsets[ids + 1]
    lengths = ends - offsets[ids]
    shifts = np.repeat(ends - lengths.cumsum(), lengths)
    return spelled[shifts + np.arange(len(shifts))].tobytes().decode(errors="replace")


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary, loaded from a local file in ``tokenizer.json`` format."""

    def __init__(self, spark: SparkSession, vocabulary_file: str):
        spec = json.loads(Path(vocabulary_file).read_text(encoding="utf-8"))
        _check_supported(spec)
        token_bytes = _get_token_bytes(spec)
        ordered_bytes = [
            token_bytes.get(token, b"") for token in range(max(token_bytes) + 1)
        ]
        offset_table = np.frombuffer(b"".join(ordered_bytes), np.uint8), np.cumsum(
            [0, *map(len, ordered_bytes)]
        )
        self._encoding = spark.sparkContext.broadcast(
            _build_encoding_tables(spec, token_bytes)
        )
        self._decoding = spark.sparkContext.broadcast(offset_table)

    def encode(self, text: Column) -> Column:
        """Encode the full text to token ids (empty for null). Special tokens are matched in the text, never added."""
        tables = self._encoding
        return arrow_row_udf(
            lambda: _make_encoder(tables.value),
            "array<int>",
            F.coalesce(text, F.lit("")),
        )

    def decode(self, ids: Column) -> Column:
        """Decode ids to text (empty for null). Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        tables = self._decoding
        return arrow_row_udf(lambda: partial(_decode, *tables.value), "string", ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of ``token_ids`` and their ``decoded`` text, using one Python worker instead of two."""
        encoding = self._encoding
        decoding = self._decoding

        def make_round_trip() -> Callable[[str], tuple[np.ndarray, str]]:
            encode = _make_encoder(encoding.value)
            decode = partial(_decode, *decoding.value)
            return lambda value: (ids := encode(value), decode(ids))

        return arrow_row_udf(
            make_round_trip,
            "struct<token_ids: array<int>, decoded: string>",
            F.coalesce(text, F.lit("")),
        )


def encode_documents(
    documents: DataFrame, codec: BytePairCodec, decode_again: bool = False
) -> DataFrame:
    """Add or replace the ``token_ids`` and ``n_tokens`` columns, plus ``decoded`` if ``decode_again`` is set.

    Null or empty text yields no tokens, and text is never truncated. Duplicate rows are preserved.
    """
    if decode_again:
        encoded_df = documents.withColumn("decoded", codec.round_trip(sanitize_text()))
        encoded_df = encoded_df.withColumns(
            {name: F.col("decoded")[name] for name in ("token_ids", "decoded")}
        )
    else:
        encoded_df = documents.withColumn("token_ids", codec.encode(sanitize_text()))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace the ``decoded`` column with the text decoded from each row's ``token_ids``."""
    return encoded_df.withColumn("decoded", codec.decode(F.col("token_ids")))
