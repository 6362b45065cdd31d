"""Brute-force Python reference implementations of the operators, over (doc_id, text) rows."""

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from tokenizers import Tokenizer

from reelwise.llm.tokens import tokenizer_path

ASCII_WHITESPACE = " \t\n\v\f\r"


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def crc32(token_ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{ASCII_WHITESPACE}]+", text or "")


def sliding_windows(items, size: int) -> list:
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def tokenize_documents(docs: list[tuple], tokenizer_name: str) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in docs
    ]


def compute_quality_metrics(text: str | None) -> tuple:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(tokens, 8))
    starts = [
        start
        for start, ngram in enumerate(sliding_windows(tokens, 8))
        if ngram_counts[ngram] > 1
    ]
    n_repeated = len({start + offset for start in starts for offset in range(8)})
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    is_rejected = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        is_rejected,
    )


def remove_common_lines(docs: list[tuple]) -> list[tuple]:
    """Deduplicate common lines and return (doc_id, n_lines, n_dropped, kept_text) rows."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in lowercase_ascii(text).split("\n"):
            if len(line.strip(ASCII_WHITESPACE)) >= 20 and doc_id is not None:
                doc_ids_by_line[line.strip(ASCII_WHITESPACE)].add(doc_id)
    owner_by_line = {
        key: max(ids) for key, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    rows = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(lowercase_ascii(line).strip(ASCII_WHITESPACE), doc_id)
            == doc_id
        ]
        rows.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return rows


def build_shingles(text: str | None, shingle_size: int) -> set:
    tokens = tuple(words(lowercase_ascii(text)))
    return (
        set(sliding_windows(tokens, min(shingle_size, len(tokens))))
        if tokens
        else set()
    )


def find_near_duplicate_groups(docs: list[tuple], shingle_size: int) -> list[tuple]:
    """Group documents transitively by pairwise Jaccard similarity of at least 0.8.

    Return (doc_id, shingle count, minimum id in the group, whether doc_id is that minimum) rows.
    """
    shingle_sets, groups = [
        build_shingles(text, shingle_size) for _, text in docs
    ], list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    doc_ids_by_group = defaultdict(set)
    for (doc_id, _), group in zip(docs, groups):
        doc_ids_by_group[group] |= {doc_id} - {None}
    min_ids = [min(doc_ids_by_group[group], default=None) for group in groups]
    return [
        (doc[0], len(shingles), min_id, doc[0] == min_id)
        for doc, shingles, min_id in zip(docs, shingle_sets, min_ids)
    ]


def remove_repeated_spans(docs: list[tuple], window_size: int) -> list[tuple]:
    """Remove repeated byte spans and return (doc_id, removed spans, remaining bytes) rows."""
    texts = [(text or "").encode() for _, text in docs]
    hash_counts = Counter(
        hash(window) for text in texts for window in sliding_windows(text, window_size)
    )
    rows = []
    for (doc_id, _), text in zip(docs, texts):
        mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, window_size)):
            if hash_counts[hash(window)] > 1:
                mask[start : start + window_size] = b"x" * window_size
        kept_bytes = bytes(byte for byte, masked in zip(text, mask) if not masked)
        rows.append(
            (doc_id, [match.span() for match in re.finditer(b"x+", mask)], kept_bytes)
        )
    return rows


def detect_contamination(docs: list[tuple], benchmark: list[tuple]) -> list[tuple]:
    """Detect n-gram overlap between documents and benchmark items.

    Return (doc_id, word count, matched word count, sorted item ids, is_contaminated) rows.
    """

    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        if tokens := tokenize(text):
            for ngram in sliding_windows(tokens, min(13, len(tokens))):
                item_ids_by_ngram[ngram].add(item_id)
    rows = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        tokens = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(sliding_windows(tokens, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(tokens)
        rows.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(map(str, item_ids)),
                is_contaminated,
            )
        )
    return rows


def assert_packed(pieces: list, docs: list[tuple], tokenizer_name: str) -> None:
    """Assert that each token is packed exactly once, in gapless sequences that fit the context window."""
    expected = Counter(
        (
            doc_id,
            start,
            len(ids[start : start + 2048]),
            crc32(ids[start : start + 2048]),
            len(ids),
        )
        for (doc_id, _), ids in zip(docs, tokenize_documents(docs, tokenizer_name))
        for start in range(0, len(ids), 2048)
    )
    assert Counter(tuple(piece[:5]) for piece in pieces) == expected
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        set(sequence_lengths) == set(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= 2048
    )
