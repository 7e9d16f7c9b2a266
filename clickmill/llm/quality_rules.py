"""Line-level quality filtering using only built-in Spark functions.

Each line is checked independently against punctuation, navigation and boilerplate rules based on C4 (Raffel et al.,
2020) and RefinedWeb (Penedo et al., 2023). Failing lines are removed, and documents that lose too much are rejected.
All operations are row-local, so no shuffle is needed.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm.runtime import with_struct_fields

RULES = ("navigation", "boilerplate", "punctuation")

# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "subscribe",
)

# Phrases found in legal notices, browser warnings and placeholder text.
NOTICE_PHRASES = (
    "©",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_MENU_SEPARATOR = r"[|>»›•·] "
_NOISE = r"[#*$%&<>=~^]+|[!?]{2,}"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？।؟۔]"""
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Line-level ratios are relative to the line's word count."""

    # Navigation: a line of links, or a single label.
    max_separator_share: float = 0.2
    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    # Boilerplate: a short notice, or filler with consecutive repeated words.
    notice_phrases: Sequence[str] = NOTICE_PHRASES
    max_notice_words: int = 25
    max_echo_share: float = 0.4
    # Punctuation: no sentence terminator in the line, or too many runs of symbols and exclamation marks.
    max_noise_share: float = 0.5
    # Document-level thresholds.
    max_lost_percent: int = 50
    min_words: int = 10
    max_repeat_percent: int = 20


DEFAULT_RULES = QualityRules()


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in an array lambda, it would be evaluated per element."""
    return F.transform(F.array(value), func)[0]


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _regex_alternation(phrases: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _first_failed_rule(line: Column, words: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null. Lines without words always pass."""
    n_words = F.size(words)
    n_repeats = F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1)))
    is_menu = (
        _count_matches(line, _MENU_SEPARATOR) > rules.max_separator_share * n_words
    )
    is_label = (n_words <= 6) & line.rlike(
        rf"(?i)^\W*+{_regex_alternation(rules.navigation_labels)}\W*+$"
    )
    is_notice = (n_words <= rules.max_notice_words) & line.rlike(
        f"(?i){_regex_alternation(rules.notice_phrases)}"
    )
    is_noisy = _count_matches(line, _NOISE) > rules.max_noise_share * n_words
    return (
        F.when(n_words == 0, F.lit(None).cast("string"))
        .when(is_menu | is_label, "navigation")
        .when(
            is_notice | (n_repeats > 1) & (n_repeats > rules.max_echo_share * n_words),
            "boilerplate",
        )
        .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
    )


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column) -> Column:
        return _let(
            _extract_words(line),
            lambda words: F.struct(
                line.alias("line"),
                words.alias("words"),
                _first_failed_rule(line, words, rules).alias("rule"),
            ),
        )

    return F.transform(F.split(text, "\n"), evaluate_line)


def _find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate ``key``. The entries' natural sort order must also sort them by ``key``."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, i - 1))) | (
                key(entry) == key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return _let(F.sort_array(entries), select_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by 5-grams that occur more than once.

    Hashing rules out most 5-grams cheaply. Only those with duplicate hashes are compared as strings.
    """

    def hash_ngram(word: Column, start: Column) -> Column:
        return F.hash(
            word, *(F.get(words, start + step) for step in range(1, _REPEAT_WINDOW))
        )

    def extract_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        ngram = F.concat_ws(" ", F.slice(words, start + 1, _REPEAT_WINDOW))
        return F.struct(ngram.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, count: acc + count)

    def count_from_hashes(hashes: Column) -> Column:
        indexed_hashes = F.transform(
            hashes,
            lambda ngram_hash, start: F.shiftleft(ngram_hash.cast("long"), 32) + start,
        )
        candidates = _find_duplicates(
            indexed_hashes, lambda entry: F.shiftright(entry, 32)
        )
        duplicates = _find_duplicates(
            F.transform(candidates, extract_ngram), lambda entry: entry["window"]
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            _let(F.sort_array(duplicates["start"]), count_covered_words)
        )

    return _let(F.transform(words, hash_ngram), count_from_hashes)


def _compute_metrics(text: Column, lines: Column) -> Column:
    def count_word_chars(selected_lines: Column) -> Column:
        return F.length(F.concat_ws("", F.flatten(selected_lines["words"])))

    def count_failed_lines(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["rule"] == rule))

    nonblank_lines = F.filter(lines, lambda line: F.size(line["words"]) > 0)["line"]
    counts = {
        "n_words": F.aggregate(
            lines, F.lit(0), lambda acc, line: acc + F.size(line["words"])
        ),
        "word_chars": count_word_chars(lines),
        "n_symbols": _count_matches(text, _SYMBOL),
        "n_dup_lines": F.size(nonblank_lines)
        - F.size(F.array_distinct(nonblank_lines)),
        "n_repeat_words": _let(F.flatten(lines["words"]), _count_repeated_words),
        "lost_chars": count_word_chars(
            F.filter(lines, lambda line: line["rule"].isNotNull())
        ),
        **{f"n_{rule}_lines": count_failed_lines(rule) for rule in RULES},
    }
    clean_text = F.array_join(
        F.filter(lines, lambda line: line["rule"].isNull())["line"], "\n"
    )
    return F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        clean_text.alias("clean_text"),
    )


def clean_lines(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Add ``clean_text`` (``text`` with failing lines removed), quality metrics, and a ``kept`` flag to each row.

    Words are delimited by ASCII whitespace. The metrics are computed on the original text:

    * ``n_words``, ``word_chars`` and ``lost_chars``: words, their code points, and those code points in failing lines;
    * ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by repeated 5-grams;
    * ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines``: lines by first failed rule.

    ``base_failed`` flags texts that are too short or too repetitive, regardless of the line rules. Other texts are
    kept unless too much is removed. Null text is treated as empty and is too short. Duplicate rows get the same
    result, and existing columns with these names are overwritten.
    """
    text = F.coalesce("text", F.lit(""))
    with_metrics = with_struct_fields(
        docs,
        _let(_evaluate_lines(text, rules), lambda lines: _compute_metrics(text, lines)),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    within_loss_limit = 100 * F.col("lost_chars") <= rules.max_lost_percent * F.col(
        "word_chars"
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )
