"""Detect credentials in text using only native Spark expressions, in one scan and with no shuffle.

Known formats are matched by regex. Unknown formats are detected by entropy: every long run of a character class is a
candidate, and is reported if any sliding window over it has an entropy close to that of random text.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetload.functions.columns import any_of, named_columns
from vetload.llm.arrays import let, prefix_sums
from vetload.llm.corpus import with_struct_fields


@dataclass(frozen=True)
class SecretPattern:
    """Flags capture ``group`` of ``pattern`` as a secret if it has at least ``shortest`` characters.

    The group must end where the match ends.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """Flags a run of ``alphabet`` as a secret if any ``window`` consecutive characters reach ``bits`` of entropy.

    Runs of more than ``longest`` characters are left to another rule.
    """

    kind: str
    alphabet: str
    window: int
    bits: float
    longest: float = math.inf


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)
# Each threshold is about two standard deviations below the mean entropy of a random window.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", string.hexdigits, window=20, bits=3.0),
    EntropyRule(
        "entropy_base32", string.ascii_uppercase + "234567", window=20, bits=3.45
    ),
    EntropyRule(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        bits=3.95,
    ),
    EntropyRule(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=16,
        bits=3.4,
        longest=23,
    ),
    EntropyRule(
        "entropy_base36", string.ascii_lowercase + string.digits, window=16, bits=3.2
    ),
)
# High-entropy false positives: numbers, words, identifiers and paths made of words, UUIDs, placeholders and alphabets.
ALLOW_LIST = (
    r"^(?:[0-9]+|[A-Z_/-]+)$",
    r"^(?:[A-Z]?[a-z]{2,}+|[0-9]*+[_/+-][0-9]*+[a-z]?+)++[a-z]?$",
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)example|placeholder|changeme|abcdefghij|0123456789|1234567890",
)


def find_secrets(
    docs: DataFrame,
    *,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column to every document: an array of ``(kind, start, end, entropy)``.

    Offsets are 0-based code points, and ``end`` is exclusive. Findings are ordered by start, then by kind in the order
    given, ``patterns`` first. Findings of one kind are leftmost and never overlap; those of different kinds may.
    ``entropy`` is the maximum window entropy in bits per character, and null for a pattern match. ``allow_list``
    suppresses entropy candidates that contain a match for any of its regexes; pattern matches are always reported.
    A pattern finding spans only the secret, or with ``whole_matches`` the full match, such as ``token=...``.

    A null or empty text has no findings. Each row is scanned in full and independently, so duplicate rows and null ids
    are preserved.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spans_by_rule = [_find_by_pattern(text, rule, whole_matches) for rule in patterns]
    spans_by_rule += [_find_by_entropy(text, rule, allow_list) for rule in classes]
    kinds = F.lit([rule.kind for rule in (*patterns, *classes)])

    def add_sort_keys(spans: Column, rule_idx: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                span.start, rule_idx.alias("rank"), span.alias("span")
            ),
        )

    def to_finding(entry: Column) -> Column:
        fields = (entry.span[name].alias(name) for name in ("start", "end", "entropy"))
        return F.struct(kinds[entry["rank"]].alias("kind"), *fields)

    sorted_spans = F.sort_array(
        F.flatten(F.transform(F.array(*spans_by_rule), add_sort_keys))
    )
    return with_struct_fields(
        docs, F.struct(F.transform(sorted_spans, to_finding)), ["secrets"]
    )


def redact_secrets(
    text: Column, secrets: Column, replacement: str = "[SECRET]"
) -> Column:
    """Replace each contiguous range covered by ``secrets`` with ``replacement``. A null text stays null."""

    def join_gaps(ends: Column) -> Column:
        gaps = F.arrays_zip(
            *named_columns(
                a=F.array_prepend(ends, 0),
                b=F.array_append(secrets.start, F.length(text)),
            )
        )
        valid_gaps = F.filter(
            gaps, lambda gap, i: (gap.b > gap.a) | (i == 0) | (i == F.size(ends))
        )
        return F.array_join(
            F.transform(
                valid_gaps, lambda gap: F.substring(text, gap.a + 1, gap.b - gap.a)
            ),
            replacement,
        )

    return F.when(
        F.size(secrets) > 0, let(F.sort_array(secrets.end), join_gaps)
    ).otherwise(text)


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy of any ``window`` consecutive characters, for a string at least that long.

    With counts c, a window's entropy is log2(window) - sum(c log2 c) / window. Each step changes two counts, so the
    sum is updated incrementally instead of being recomputed. The counts are stored as the character codes of a string,
    since Spark can replace one character but not one element of an array.
    """
    if not 0 < window < 256:
        raise ValueError("A window has 1 to 255 characters")
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    term_deltas = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def get_count(counts: Column, symbol: Column) -> Column:
        return F.ascii(F.substring(counts, symbol, 1))

    def update_count(counts: Column, symbol: Column, delta: int) -> Column:
        return F.overlay(counts, F.char(get_count(counts, symbol) + delta), symbol, 1)

    def scan_windows(symbols: Column) -> Column:
        def advance_window(state: Column, incoming: Column) -> Column:
            is_full = state.seen >= window
            outgoing = F.get(symbols, state.seen - window)
            remaining_counts = F.when(
                is_full, update_count(state.counts, outgoing, -1)
            ).otherwise(state.counts)
            outgoing_delta = F.when(
                is_full, term_deltas[get_count(remaining_counts, outgoing)]
            ).otherwise(0.0)
            total = (
                state.total
                - outgoing_delta
                + term_deltas[get_count(remaining_counts, incoming)]
            )
            min_total = F.when(is_full, F.least(state.least, total)).otherwise(total)
            return _entropy_state(
                state.seen + 1,
                update_count(remaining_counts, incoming, 1),
                total,
                min_total,
            )

        initial_state = _entropy_state(
            F.lit(0), F.lit("\0" * len(alphabet)), F.lit(0.0), F.lit(0.0)
        )
        return F.aggregate(
            symbols,
            initial_state,
            advance_window,
            lambda state: F.round(math.log2(window) - state.least / window, 9),
        )

    characters = F.regexp_extract_all(candidate, F.lit("."), 0)
    return let(
        F.transform(characters, lambda character: F.instr(F.lit(alphabet), character)),
        scan_windows,
    )


def _entropy_state(
    n_seen: Column, counts: Column, total: Column, min_total: Column
) -> Column:
    return F.struct(
        n_seen.alias("seen"),
        counts.alias("counts"),
        total.alias("total"),
        min_total.alias("least"),
    )


def _find_by_pattern(text: Column, rule: SecretPattern, whole_matches: bool) -> Column:
    def to_span(match: Column, end: Column) -> Column:
        secret = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        span = _span_struct(
            match if whole_matches else secret, end, F.lit(None).cast("double")
        )
        return F.when(F.length(secret) >= rule.shortest, span)

    return F.filter(
        _map_matches(text, rule.pattern, to_span), lambda span: span.isNotNull()
    )


def _find_by_entropy(
    text: Column, rule: EntropyRule, allow_list: Sequence[str]
) -> Column:
    def to_span(match: Column, end: Column) -> Column:
        is_allowed = any_of(match.rlike(pattern) for pattern in allow_list)
        is_candidate = (F.length(match) <= rule.longest) & ~is_allowed
        return _span_struct(
            match,
            end,
            F.when(is_candidate, max_window_entropy(match, rule.alphabet, rule.window)),
        )

    run_pattern = f"[{re.escape(rule.alphabet)}]{{{rule.window},}}"
    return F.filter(
        _map_matches(text, run_pattern, to_span), lambda span: span.entropy >= rule.bits
    )


def _span_struct(secret: Column, end: Column, entropy: Column) -> Column:
    return F.struct(
        (end - F.length(secret)).alias("start"),
        end.alias("end"),
        entropy.alias("entropy"),
    )


def _map_matches(
    text: Column, pattern: str, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(match, end)`` to every match of ``pattern``.

    Spark does not return match offsets, so they are computed as prefix sums of the gap and match lengths.
    """

    def map_with_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        return F.when(F.size(matches) > 0, F.zip_with(matches, ends, func)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), map_with_offsets)
