"""Brute-force reference implementations for verifying results on small inputs."""

import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby

import xxhash

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_text_stats(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + i
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for i in range(5)
            }
        ),
    }


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if pii_type == "card":
            checksum = sum(digits[-1::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 12 <= len(digits) <= 19 and checksum % 10 == 0
        if pii_type == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        return pii_type == "email" or 9 <= len(digits) <= 15

    matches = [
        (match.start(), priority, pii_type, match.end())
        for priority, (pii_type, pattern) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]
    return [(pii_type, start, end) for start, _, pii_type, end in sorted(matches)]


def compute_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def find_near_duplicate_groups(fingerprints: dict, max_distance: int) -> dict:
    pairs = combinations(fingerprints.items(), 2)
    similar_pairs = [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return components(list(fingerprints), similar_pairs)


def find_shared_spans(
    texts: dict[int, str | None], min_words: int
) -> dict[int, tuple[list, list]]:
    """Return each document's word spans covered by n-grams shared with any other document, and with an earlier one."""
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    ngrams_by_doc = {
        doc_id: list(zip(*(words[i:] for i in range(min_words))))
        for doc_id, words in words_by_doc.items()
    }
    docs_by_ngram = defaultdict(set)
    for doc_id, ngrams in ngrams_by_doc.items():
        for ngram in ngrams:
            docs_by_ngram[ngram].add(doc_id)

    def merge_spans(starts: list[int]) -> list[tuple[int, int]]:
        covered = sorted({start + i for start in starts for i in range(min_words)})
        runs = (
            list(run)
            for _, run in groupby(enumerate(covered), lambda pair: pair[1] - pair[0])
        )
        return [(run[0][1], run[-1][1] + 1) for run in runs]

    return {
        doc_id: (
            merge_spans(
                [
                    start
                    for start, ngram in enumerate(ngrams)
                    if len(docs_by_ngram[ngram]) > 1
                ]
            ),
            merge_spans(
                [
                    start
                    for start, ngram in enumerate(ngrams)
                    if min(docs_by_ngram[ngram]) < doc_id
                ]
            ),
        )
        for doc_id, ngrams in ngrams_by_doc.items()
    }


def evaluate_hosts(
    failures: dict[str, list[set]], rules: list[str], max_rate: float
) -> dict[str, tuple[float, bool]]:
    """Return each host's smoothed overall failure rate and rejection flag, given the rules its documents failed."""
    rates, rejected = {}, set()
    for rule_set in [set(rules), *({rule} for rule in rules)]:
        counts = {
            host: (len(docs), sum(bool(doc & rule_set) for doc in docs))
            for host, docs in failures.items()
        }
        total = sum(n for n, _ in counts.values())
        dof = len(counts) - 1
        mean = sum(n_failed for _, n_failed in counts.values()) / total
        chi_square = sum(
            n * (n_failed / n - mean) ** 2 for n, n_failed in counts.values()
        ) / (mean * (1 - mean))
        correlation = (chi_square - dof) / (
            total - sum(n * n for n, _ in counts.values()) / total - dof
        )
        prior_strength = (
            min(max(1 / correlation - 1, 2), 1000) if correlation > 0 else 1000
        )
        for host, (n, n_failed) in counts.items():
            alpha = prior_strength * mean + n_failed
            beta = prior_strength * (1 - mean) + n - n_failed
            rate, stddev = alpha / (alpha + beta), (
                alpha * beta / (alpha + beta + 1)
            ) ** 0.5 / (alpha + beta)
            rates.setdefault(host, rate)
            if rate > max(max_rate, mean + 2 * stddev):
                rejected.add(host)
    return {host: (rate, host in rejected) for host, rate in rates.items()}


def build_kd_shards(
    rows: list[dict], dimensions: list[str], n_shards: int
) -> list[list[dict]]:
    """Build k-d tree shards by trying every split point. Rows need a ``size`` and distinct values per dimension."""

    def value_range(subset: list[dict], dimension: str) -> float:
        return max(row[dimension] for row in subset) - min(
            row[dimension] for row in subset
        )

    def split(
        subset: list[dict], start_shard: int, end_shard: int, size_offset: int
    ) -> list[list[dict]]:
        if end_shard - start_shard == 1:
            return [subset]
        split_dimension = max(
            dimensions,
            key=lambda dimension: value_range(subset, dimension)
            / value_range(rows, dimension),
        )
        subset, mid_shard = (
            sorted(subset, key=lambda row: row[split_dimension]),
            (start_shard + end_shard) // 2,
        )
        target_offset = sum(row["size"] for row in rows) * mid_shard // n_shards
        prefix_sums = list(
            accumulate((row["size"] for row in subset), initial=size_offset)
        )
        split_index = min(
            range(len(prefix_sums)),
            key=lambda n_left: (abs(prefix_sums[n_left] - target_offset), -n_left),
        )
        return split(subset[:split_index], start_shard, mid_shard, size_offset) + split(
            subset[split_index:], mid_shard, end_shard, prefix_sums[split_index]
        )

    return split(rows, 0, n_shards, 0)
