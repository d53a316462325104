"""Brute-force reference implementations of the corpus operators, written for clarity rather than speed."""

import bisect
import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict

import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def _extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_checksum % 10 == 0


def _is_ipv4_address(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


STRICT_CHECKS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", _is_ipv4_address),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_strict_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in STRICT_CHECKS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines, and words covered by repeated 8-grams."""
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fingerprint(text: str | None) -> int:
    words = re.findall(WORD_PATTERN, ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_components(keys: set[int], max_distance: int) -> list[set[int]]:
    """Return the connected components of unsigned keys, linking keys within Hamming distance ``max_distance``."""
    components, unvisited = [], set(keys)
    while unvisited:
        component = [unvisited.pop()]
        for key in component:
            neighbours = {
                other
                for other in unvisited
                if (key ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbours
            component += neighbours
        components.append(set(component))
    return components


def remove_repeated_passages(docs: list[tuple], window_size: int) -> list[tuple]:
    """Return the ID, removed byte ranges and remaining bytes for each ``(doc_id, text)``."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for i in range(len(data) - window_size + 1):
            min_doc_id_by_window.setdefault(data[i : i + window_size], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[data[i : i + window_size]] < doc_id
            ):
                duplicate_mask[i : i + window_size] = b"\x01" * window_size
        removed_ranges = [
            match.span() for match in re.finditer(b"\x01+", duplicate_mask)
        ]
        results.append(
            (
                doc_id,
                removed_ranges,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def find_benchmark_overlaps(
    docs: list[tuple], benchmark_items: list[tuple]
) -> list[tuple]:
    """Return the ID, word count, matched word count and matching item IDs for each ``(doc_id, text)``."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for i in range(max(1, len(words) - 12)):
                item_ids_by_ngram[words[i : i + 13]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for i in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[i : i + length]):
                    matched_positions.update(range(i, i + length))
                    matched_item_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return results


def pieces(docs: list[tuple], tokenizer, capacity: int) -> list[tuple]:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and the CRC-32 of the token IDs for each chunk."""
    results = []
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            results.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    return results


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences used by sequential best-fit decreasing bin packing."""
    remaining_capacities: list[int] = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(remaining_capacities, length)
        bisect.insort(
            remaining_capacities,
            (remaining_capacities.pop(i) if i < len(remaining_capacities) else capacity)
            - length,
        )
    return len(remaining_capacities)
