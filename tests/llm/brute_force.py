"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import accumulate, combinations, takewhile

import regex
import sentencepiece
import tokenizers
import xxhash

from cohortcast.llm import license_rules


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def signed(number: int) -> int:
    return number - (number >> 63 << 64)


def simhash(weighted_terms: Iterable[tuple[str, int]]) -> int:
    hashed = [
        (xxhash.xxh64_intdigest(term.encode(), 42), weight)
        for term, weight in weighted_terms
    ]
    bits = (
        sum(weight if value >> bit & 1 else -weight for value, weight in hashed) > 0
        for bit in range(64)
    )
    return signed(sum(is_set << bit for bit, is_set in enumerate(bits)))


def shingle_fingerprint(text: str | None) -> int:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - 2, bool(words)))
    return simhash((" ".join(words[start : start + 3]), 1) for start in starts)


def term_fingerprint(text: str | None) -> int:
    counts = Counter(split_words((text or "").lower()))
    return simhash(
        (term, int(min(len(term), 12) * (1 + math.log(n))))
        for term, n in counts.items()
    )


def near_pairs(fingerprints: Iterable[int], radius: int) -> list[tuple[int, int]]:
    pairs = combinations(sorted(set(fingerprints)), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def compute_repetition_stats(text: str | None) -> dict[str, float]:
    words = split_words(text)
    n_chars = sum(map(len, words))
    lines = (text or "").split("\n")
    dup_lines = [
        line for i, line in enumerate(lines) if split_words(line) and line in lines[:i]
    ]
    stats = {
        "n_words": len(words),
        "word_chars": n_chars,
        "n_dup_lines": len(dup_lines),
    }
    stats["n_symbols"] = sum(char in "#*$%&|<>" for char in text or "")
    stats["dup_line_share"] = sum(
        len(word) for line in dup_lines for word in split_words(line)
    ) / max(n_chars, 1)

    def char_fraction(positions: set[int]) -> float:
        return sum(len(words[position]) for position in positions) / max(n_chars, 1)

    for n in range(2, 11):
        ngram_starts: dict[tuple, list[int]] = {}
        for start in range(len(words) - n + 1):
            ngram_starts.setdefault(tuple(words[start : start + n]), []).append(start)
        coverage = [
            {start + i for start in starts for i in range(n)}
            for starts in ngram_starts.values()
            if len(starts) > 1
        ]
        if n < 5:
            stats[f"top_{n}gram_share"] = max(map(char_fraction, coverage), default=0.0)
        else:
            stats[f"dup_{n}gram_share"] = char_fraction(set().union(*coverage))
        if n == 5:
            stats["n_repeat_words"] = len(set().union(*coverage))
    return stats


def find_duplicate_lines(
    texts: Sequence[str | None],
    min_lines: int,
    long_line_chars: float,
    min_doc_freq: float,
) -> list[tuple[list[int], int]]:
    """Return, for each text, the indices of the lines to remove and how many belong to a duplicate run of lines."""
    lines_by_doc = [
        [line.strip(" \t\v\f\r") for line in (text or "").split("\n")] for text in texts
    ]
    doc_freqs = Counter(line for lines in lines_by_doc for line in set(lines))
    frequent = {
        line
        for line, n in doc_freqs.items()
        if n >= min_doc_freq and sum(map(str.isalpha, line)) >= 6
    }
    seen_runs, seen_lines, removed = set(), set(), []
    for lines in lines_by_doc:
        indices, run_duplicates, line_duplicates = (
            [i for i, line in enumerate(lines) if line],
            set(),
            set(),
        )
        for run in (
            indices[start : start + min_lines]
            for start in range(len(indices) - min_lines + 1)
        ):
            content = tuple(lines[i] for i in run)
            run_duplicates |= set(run) if content in seen_runs else set()
            seen_runs.add(content)
        for i in indices:
            if lines[i] in seen_lines and (
                len(lines[i]) >= long_line_chars or lines[i] in frequent
            ):
                line_duplicates.add(i)
            seen_lines.add(lines[i])
        removed.append((sorted(run_duplicates | line_duplicates), len(run_duplicates)))
    return removed


def find_duplicate_spans(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return, for each text, the byte spans that duplicate substrings of earlier texts and the remaining bytes."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                mask[start : start + length] = b"x" * length
        seen.update(windows)
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, mask, strict=True)
            if not is_duplicate
        )
        results.append(([run.span() for run in re.finditer(b"x+", mask)], deduplicated))
    return results


def sainte_lague(votes: Sequence[int], seats: int) -> list[int]:
    """Allocate seats one at a time with the Sainte-Lague method, breaking ties by lowest party index."""
    allocation = [0] * len(votes)
    for _ in range(seats):
        allocation[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * allocation[party] + 1),
            )
        ] += 1
    return allocation


def count_cyclic_window_words(
    sizes: Sequence[int], start: int, n_words: int
) -> list[int]:
    """Count the words each document contributes to a cyclic window, which may wrap around several times."""
    doc_by_word = [
        doc_index for doc_index, size in enumerate(sizes) for _ in range(size)
    ]
    counts = Counter(
        doc_by_word[(start + offset) % len(doc_by_word)] for offset in range(n_words)
    )
    return [counts[doc_index] for doc_index in range(len(sizes))]


def url_score(
    url: str, training: dict[bool, list[str]], order: int, min_count: int
) -> float:
    """Return the URL's mean per-character log-likelihood ratio of the rejected to the accepted n-gram model."""

    def ngrams(text: str) -> list[list[str]]:
        padded = "\x02" * order + text + "\x03"
        return [
            [padded[end - size : end + 1] for size in range(order + 1)]
            for end in range(order, len(padded))
        ]

    counts = {
        label: Counter(g for u in urls for suffixes in ngrams(u) for g in suffixes)
        for label, urls in training.items()
    }

    def get_successor_counts(label: bool, context: str) -> list[int]:
        return [n for ngram, n in counts[label].items() if ngram[:-1] == context]

    def log_probability(label: bool, suffixes: list[str]) -> float:
        probability = 1 / 256
        for ngram in suffixes:
            label_counts = get_successor_counts(label, ngram[:-1])
            other_counts = get_successor_counts(not label, ngram[:-1])
            if label_counts and (
                len(ngram) == 1 or sum(label_counts + other_counts) >= min_count
            ):
                probability = (
                    counts[label][ngram] + len(label_counts) * probability
                ) / (sum(label_counts) + len(label_counts))
        return math.log(probability)

    log_ratios = [
        log_probability(True, suffixes) - log_probability(False, suffixes)
        for suffixes in ngrams(url)
    ]
    return sum(log_ratios) / len(log_ratios)


def count_phrases(
    rows: Iterable[tuple[str | None, str | None]], max_words: int = 4
) -> Counter:
    """Count each (language, phrase) in (language, text) rows. The empty phrase holds the total word count."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def find_collocations(
    rows: Iterable[tuple[str | None, str | None]], min_count: int, n_top: int
) -> list[tuple]:
    """Return sorted (language, rank, phrase, count, left count, right count, total word count, score) rows."""
    counts = count_phrases(rows)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    fragments = {
        (lang, phrase[start:end])
        for (lang, phrase), count in candidates.items()
        for start, end in combinations(range(len(phrase) + 1), 2)
        if end - start < len(phrase)
        and 100 * count >= 80 * counts[lang, phrase[start:end]]
    }
    scored = []
    for lang, phrase in candidates.keys() - fragments:
        count = counts[lang, phrase]
        split_counts = [
            (counts[lang, phrase[:i]], counts[lang, phrase[i:]])
            for i in range(1, len(phrase))
        ]
        scores = [2_000_000 * count // sum(part_counts) for part_counts in split_counts]
        scored.append(
            (
                lang,
                -min(scores),
                -count,
                " ".join(phrase).encode(),
                *split_counts[scores.index(min(scores))],
            )
        )
    ranks, result = Counter(), []
    for lang, score, count, phrase, left, right in sorted(scored):
        ranks[lang] += 1
        result.append(
            (
                lang,
                ranks[lang],
                phrase.decode(),
                -count,
                left,
                right,
                counts[lang, ()],
                -score,
            )
        )
    return [row for row in result if row[1] <= n_top]


def align_token_groups(
    texts: Sequence[str | None],
) -> list[tuple[list[tuple[list, list]], list[tuple[int, int]]]]:
    """Encode each full text with both tokenizer libraries and return its aligned ID groups and each link's ID pair."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )

    def piece_bytes(token: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token)
        return (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    results = []
    for text in texts:
        a, b = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text or "")
        if not text or b"".join(map(piece_bytes, b)) != f" {text}".encode():
            results.append(([], []))
            continue
        # Byte-level vocabulary entries have one character per byte.
        sizes = [len(tokenizer_a.id_to_token(token)) for token in a], [
            len(piece_bytes(token)) for token in b
        ]
        a_index, b_index = (
            [i for i, size in enumerate(token_sizes) for _ in range(size)]
            for token_sizes in sizes
        )
        ends = sorted(set(accumulate(sizes[0])) & set(accumulate(sizes[1])))
        spans = zip([0, *ends], ends, strict=False)
        groups = [
            (
                a[a_index[start] : a_index[end - 1] + 1],
                b[b_index[start] : b_index[end - 1] + 1],
            )
            for start, end in spans
        ]
        results.append(
            (groups, [(a[i], b[j]) for i, j in set(zip(a_index, b_index, strict=True))])
        )
    return results


def summarize_alignments(texts: Sequence[str | None]) -> list[tuple]:
    """Return each text's token (per side), group, link and best-link counts, summed link frequency and group digest."""
    aligned = align_token_groups(texts)
    counts = Counter(pair for _, links in aligned for pair in set(links))
    max_counts = {a: count for (a, _), count in reversed(counts.most_common())}
    rows = []
    for groups, links in aligned:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        n_tokens = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in links)
        digest = hashlib.sha256(serialized.encode()).hexdigest() if groups else ""
        rows.append(
            (
                *n_tokens,
                len(groups),
                len(links),
                n_best,
                sum(map(counts.get, links)),
                digest,
            )
        )
    return rows


def license_sentences(text: str | None) -> list[str]:
    """Return the identifiers of the text's sentences, without the fast paths that skip full matching for most texts."""
    identifiers = []
    for i, part in enumerate(regex.split(license_rules.SPDX_TAG, (text or "").lower())):
        if i % 2:
            terms = regex.findall(r"[^\s()]+", part)
            identifiers += [
                _spdx_identifier(term)
                for term in terms
                if term not in ("and", "or", "with")
            ]
            continue
        boundary_pattern = r"[.!?](?<!\b(?:[a-z]|co|corp|dr|inc|jr|llc|ltd|st)\.)[ \t-\r]|\n[^\p{L}\p{N}\n]*\n"
        for sentence in regex.split(boundary_pattern, part):
            sentence = regex.sub("n['’]t|(?<=can)not", " not", sentence).replace(
                "licenc", "licens"
            )
            words = regex.findall(
                r"[\p{L}\p{N}]+",
                sentence.replace("©", " copyright ").replace("+", " or later "),
            )
            if any(map(str.isalpha, sentence)) or "©" in sentence:
                has_legal_terms = regex.search(
                    rf"\b(?:{license_rules.LEGAL_WORDS})\b", " ".join(words)
                )
                identifiers += _match_known_sentences(" ".join(words)) or [
                    "unknown" if has_legal_terms else "other"
                ]
    return identifiers


def _spdx_identifier(term: str) -> str:
    for key in (term, regex.split(r"-\d|\+", term)[0]):
        if key in license_rules.SPDX_NAMES:
            return f"grant:{license_rules.SPDX_NAMES[key]}"
    return (
        "license_exception"
        if "exception" in term or term.endswith("-note")
        else "grant:NOASSERTION"
    )


def _match_known_sentences(sentence: str) -> list[str]:
    """At each word, try the known sentence patterns, then a denial or grant followed by a list of license names."""
    name_patterns = {
        name: pattern for name, (_, pattern) in license_rules.LICENSE_NAMES.items()
    }

    def find_first_match(
        patterns: dict[str, str], position: int, prefix: str = ""
    ) -> tuple[str, int] | None:
        for name, pattern in patterns.items():
            if match := re.compile(rf"{prefix}(?:{pattern})\b").match(
                sentence, position
            ):
                return name, match.end()
        return None

    identifiers, position = [], 0
    prefixes = {
        "denial": f"{license_rules.DENIAL} {license_rules.GRANT} ",
        "grant": f"{license_rules.GRANT} ",
    }
    for word in re.finditer(r"\S+", sentence):
        if word.start() >= position and (
            matched := find_first_match(license_rules.SENTENCE_PATTERNS, word.start())
        ):
            identifiers, position = [*identifiers, matched[0]], matched[1]
        for kind, prefix in prefixes.items():
            has_prefix = word.start() >= position and re.compile(prefix).match(
                sentence, word.start()
            )
            matched = has_prefix and find_first_match(
                name_patterns, word.start(), prefix
            )
            while matched:
                identifiers, position = [*identifiers, f"{kind}:{matched[0]}"], matched[
                    1
                ]
                matched = find_first_match(
                    name_patterns, position, f"{license_rules.NAME_SEPARATOR} "
                )
    return identifiers


def licenses(text: str | None) -> tuple[list[str], str]:
    """Return the text's licenses and their category by matching each rule against its sentence identifiers."""
    identifiers = license_sentences(text)
    sequence: list = []
    for name in identifiers:
        trailing_preamble = takewhile(
            license_rules.PREAMBLE.__contains__, reversed(sequence)
        )
        sequence += [] if name in trailing_preamble else [name]
    sequence.append("other")
    for rule in license_rules.RULES:
        for start in range(len(sequence) - 1, -1, -1):
            end = start
            for step in rule.sequence.split():
                if sequence[end : end + 1] == [step.rstrip("?")]:
                    end += 1
                elif not step.endswith("?"):
                    break
            else:
                while sequence[start - 1] in license_rules.PREAMBLE:
                    start -= 1
                while sequence[end] in license_rules.PREAMBLE + license_rules.CLOSING:
                    end += 1
                sequence[start:end] = [rule]
    matched = [item for item in sequence if isinstance(item, license_rules.Rule)]
    legal_mentions = set(identifiers) - {
        "other",
        "copyright",
        *license_rules.INCIDENTAL,
    }
    categories = sorted(
        (rule.category for rule in matched), key=license_rules.CATEGORIES.index
    )
    return (
        list(dict.fromkeys(rule.license for rule in matched)),
        ["unknown" if legal_mentions else "none", *categories][-1],
    )
